"""Folders that grow like the input of a stream."""

import glob
import os
import tempfile


class FileStream:
    """A folder that receives one Parquet file per call, with increasing modification times."""

    def __init__(self, spark, schema):
        self.spark, self.schema = spark, schema
        self.folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
        self.n = 0

    def add(self, rows):
        staging = tempfile.mkdtemp(prefix="stream-part-", dir="/tmp")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("overwrite").parquet(staging)
        for f in glob.glob(f"{staging}/*.parquet"):
            target = os.path.join(self.folder, f"part-{self.n:05d}.parquet")
            os.replace(f, target)
            os.utime(target, (1_700_000_000 + self.n, 1_700_000_000 + self.n))
        self.n += 1


def scratch(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")
