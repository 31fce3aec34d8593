"""Traffic jobs and reports that run against the tables in a data folder.

Jobs that persist tables write them to a scratch folder, and their results are read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import latest
from millrace.plans.lineage import materialize, make_scratch_folder
from millrace.sources.topics import MESSAGE_KEY
from millrace.traffic import dashboard
