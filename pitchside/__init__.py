"""pitchside: soccer match analytics as Spark DataFrame jobs.

Raw match, player, lineup and event tables are conformed, staged and
aggregated into league tables, head-to-head records, player and tactical
summaries and winning-team profiles, with rankings, trends, regressions,
data-quality checks and cross-source reconciliation on top.
"""

__version__ = "0.1.0"
