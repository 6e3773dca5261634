"""moistura: daily soil-moisture feature engineering on Spark.

Ground-station readings (probe networks and flux towers) and remote-sensing
scenes are turned into one model-ready daily table per site, and a small
recurrent model is trained and scored on it, all as DataFrame jobs over every
site at once.
"""

__version__ = "0.1.0"
