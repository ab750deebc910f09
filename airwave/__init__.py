"""airwave: broadcast audience analytics on Spark.

The library turns ratings exports (stored as spreadsheet cell grids), stored
programme-guide and fixture web pages, hand-entered guide rows and small
lookups into clean, typed tables; it repairs programmes cut by the 02:00
broadcast-day boundary, matches each airing to its fixture, labels it Live or
Non-Live, and summarises audiences by league, channel, round and match.

Every operator is a function from DataFrames to a DataFrame (or a Column
expression), built from Spark's own DataFrame operators so Catalyst plans the
work.  Lookups are passed in as DataFrames; nothing is read on import.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
