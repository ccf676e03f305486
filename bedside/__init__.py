"""bedside: cohort, feature, text, model and topic jobs for intensive-care data on Spark.

Every job is a function from DataFrames (or a folder of tables) to DataFrames.
Fitted values that must be reused -- scaling statistics, vocabularies, model
weights -- are returned as explicit values and passed back in when applying.
"""

__version__ = "0.1.0"
