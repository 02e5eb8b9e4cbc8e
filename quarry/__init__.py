"""quarry: social, text, sensor and media analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- table loaders with explicit schemas, file readers and sinks
* ``functions`` -- Column expressions (tokenising, parsing, HTML, sentiment)
* ``operators`` -- DataFrame -> DataFrame (or fitted model) building blocks
* ``streaming`` -- Structured Streaming jobs with checkpointed, idempotent sinks
* ``plans``     -- complete jobs of the form ``job(spark, root)`` reading the
                   tables under ``root`` and returning the result DataFrame
"""

__version__ = "0.1.0"
