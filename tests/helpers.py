"""Builders for small landed rows; every field not given is NULL."""

from pyspark.sql.types import StructType

from tillroll.sources.landed import LANDED_SCHEMAS


def landed(spark, table, rows):
    schema = StructType.fromDDL(LANDED_SCHEMAS[table])
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)
