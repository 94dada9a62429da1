"""secmaster: securities reference data on Spark.

Turns daily bulk-copy extracts of organizations, instruments, quotes and
market identifiers into a published table of ticker symbols, and keeps a
catalog table pointed at the newest snapshot in response to ready events.

Everything is a function from DataFrames to DataFrames (or a small job
composed of them); paths, dates and clocks are arguments.
"""

__version__ = "0.1.0"
