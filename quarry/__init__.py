"""quarry: course-engagement, log, exam and model-training jobs written on Spark.

Every job is a plain function over DataFrames. Table readers live in
``quarry.sources``, column expressions in ``quarry.functions``, reusable
table transforms in ``quarry.operators``, end-to-end jobs that read a folder
of tables in ``quarry.plans`` and continuously updated jobs in
``quarry.streaming``.
"""

__version__ = "0.1.0"
