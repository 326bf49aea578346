"""cartflow: shopping-cart stream analytics on Spark.

The package turns cart events delivered by a message bus into purchase,
product and category affinity tables, keeps those tables keyed and safe to
replay, and audits the stream (offsets, lag, late records, windows).

Layout:

* ``functions`` -- Column expressions (number parsing, UTF-8 text, time
  parts, word tokens).  No I/O.
* ``sources`` -- readers for the record envelope, JSON event parsing and
  the test-data table folder.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks; they work
  on batch and streaming frames alike.
* ``sinks`` -- table writers, the keyed change log, previews and archives.
* ``streaming`` -- Structured Streaming jobs built from the operators.
* ``plans`` -- named jobs of ``(spark, data_dir)`` that read a folder of
  tables and return the result as a DataFrame.
"""

__version__ = "0.1.0"
