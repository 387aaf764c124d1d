"""breachlens: security-incident analytics on Apache Spark.

The package cleans raw incident deliveries, serves the dashboard figures
computed from them, validates and scores resolution-time prediction
requests, trains and evaluates the random-forest model behind those
predictions, clusters incidents into risk profiles and keeps all of this
current from streams.  Every job is a Spark DataFrame plan: sources in
``sources``, column expressions in ``functions``, table-to-table operators in
``operators``, MLlib work in ``models``, Structured Streaming jobs in
``streaming`` and runnable end-to-end jobs over a data folder in ``plans``.
"""

__version__ = "0.1.0"
