"""vintage: PySpark jobs for data collected repeatedly as dated snapshots.

A statistics service is polled on a schedule; every poll (a *snapshot*, or
vintage) returns one measure per entity and period, and later polls may
revise earlier values.  The package lands those responses, keeps every raw
record (bronze), cleans them into a typed history of all snapshots and the
newest snapshot (silver), and publishes period totals, rankings and growth
rates (gold).

Every step is a function from DataFrame to DataFrame (or a writer), so the
same code runs on a laptop and on a cluster; only sinks trigger Spark jobs.
"""

from vintage.spec import PanelSpec, POPULATION

__all__ = ["PanelSpec", "POPULATION"]
