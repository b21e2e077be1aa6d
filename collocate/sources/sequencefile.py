"""Reading count files delivered as Hadoop SequenceFiles.

The classic n-gram corpus ships as ``SequenceFile<LongWritable, Text>``: the
key is a byte offset and the value one or more count lines.  The reader keeps
(file, offset, value) so the lines can go through the same parser as the
``ngram_records`` table (``collocate.sources.records``).  SequenceFiles are
splittable, so a large file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

RECORD_COLUMNS = ["rec_key", "lang", "corpus", "shard", "value"]
_RECORD = StructType().add("rec_key", LongType()).add("value", StringType())


def read_ngram_sequencefile(spark: SparkSession, path: str, lang: str, corpus: str) -> DataFrame:
    """(rec_key, lang, corpus, shard, value) rows of the SequenceFiles at ``path``.

    ``path`` may be a file, a folder or a glob; ``shard`` is the file that a record
    comes from, so that a quarantined line can be found again.
    """
    # One at a time: with batches, the task would be past a file's end at its last records.
    pairs = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text", batchSize=1)
    # createDataFrame would send every record through a Python function.  Its last step
    # alone keeps them in the JVM, where the task also knows which file it reads.
    rows = spark.sparkContext._jvm.SerDeUtil.toJavaArray(pairs._to_java_object_rdd())
    records = DataFrame(spark._jsparkSession.applySchemaToPythonRDD(rows.rdd(), _RECORD.json()), spark)
    return records.select("rec_key", F.lit(lang).alias("lang"), F.lit(corpus).alias("corpus"),
                          F.input_file_name().alias("shard"), "value")
