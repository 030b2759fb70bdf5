"""givelens: donation and fundraising analytics as Spark DataFrame jobs.

Operators take and return DataFrames and never collect data to the driver.
Every series operator is keyed (by default on ``org_id``), so one Spark job
covers every organization, region or campaign at once.
"""

__version__ = "0.1.0"
