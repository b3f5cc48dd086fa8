"""Risk screening for health-testing records, expressed as Spark DataFrame jobs.

Subpackages:

* ``functions``  - Column expressions: date parsing, text recodes, numbers.
* ``operators``  - DataFrame -> DataFrame operators: cleaning, scoring, curves,
  bands, reports, spatial catchments, feature preparation, models, explanations.
* ``sources``    - table readers and writers, the prediction log.
* ``streaming``  - Structured Streaming jobs for requests and outcomes.
* ``plans``      - end-to-end jobs that take ``(spark, base_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
