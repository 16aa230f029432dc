"""Block-compressed key/value SequenceFiles, which stay splittable with any codec.

Records stay in the JVM for both reads and writes. A key must be one of ``RECORD_TYPES``. A value
may also be a map of those types, stored as a ``MapWritable``, or an array, stored as a map from
index to element. Hadoop's ``ArrayWritable`` is not used because reading it requires a compiled
subclass for each element type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, MapType

from linemill.sources import filesystem

CODECS = {
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
}

# Maps each supported column type to its Spark encoder and Hadoop Writable class.
RECORD_TYPES = {
    "boolean": ("BOOLEAN", "BooleanWritable"),
    "tinyint": ("BYTE", "ByteWritable"),
    "int": ("INT", "IntWritable"),
    "bigint": ("LONG", "LongWritable"),
    "float": ("FLOAT", "FloatWritable"),
    "double": ("DOUBLE", "DoubleWritable"),
    "string": ("STRING", "Text"),
    "binary": ("BINARY", "BytesWritable"),
}

LINE_RECORD = ("bigint", "string")


def write_sequence_files(
    df: DataFrame, path: str, key_col: str, value_col: str, codec: str = "snappy"
) -> None:
    """Write one record per row, skipping rows where ``key_col`` or ``value_col`` is null."""
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {sorted(CODECS)}, not {codec!r}")
    spark, records_df = df.sparkSession, df.select(key_col, value_col).toDF(
        "key", "value"
    )
    storage_types = [_to_storage_type(field.dataType) for field in records_df.schema]
    encoder = _pair_encoder(spark, *storage_types)
    if isinstance(records_df.schema["value"].dataType, ArrayType):
        indices = F.transform("value", lambda _, index: index)
        records_df = records_df.withColumn("value", F.map_from_arrays(indices, "value"))
    filesystem.require_absent(spark, path)
    hadoop = spark._jvm.org.apache.hadoop
    jvm_spark = spark._jvm.org.apache.spark

    conf = hadoop.conf.Configuration(spark._jsc.hadoopConfiguration())
    conf.set("mapreduce.output.fileoutputformat.compress", "true")
    conf.set("mapreduce.output.fileoutputformat.compress.type", "BLOCK")
    conf.set("mapreduce.output.fileoutputformat.compress.codec", CODECS[codec])

    non_null_df = records_df.filter("key IS NOT NULL AND value IS NOT NULL")
    pair_rdd = getattr(non_null_df._jdf, "as")(encoder).rdd()
    to_writable = jvm_spark.api.python.JavaToWritableConverter()
    writable_rdd = jvm_spark.api.python.PythonHadoopUtil.convertRDD(
        pair_rdd, to_writable, to_writable
    )
    jvm_spark.api.java.JavaPairRDD.fromJavaRDD(
        writable_rdd.toJavaRDD()
    ).saveAsNewAPIHadoopFile(
        path,
        *(_writable_class(spark, data_type) for data_type in storage_types),
        hadoop.mapreduce.lib.output.SequenceFileOutputFormat().getClass(),
        conf,
    )


def read_sequence_files(
    spark: SparkSession,
    path: str,
    key_col: str,
    value_col: str,
    types: Sequence[str] = LINE_RECORD,
) -> DataFrame:
    """Read records into ``key_col`` and ``value_col``, whose DDL types are given by ``types``."""
    declared_types = [DataType.fromDDL(ddl) for ddl in types]
    storage_types = list(map(_to_storage_type, declared_types))
    encoder = _pair_encoder(spark, *storage_types)
    jsc = spark._jsc
    jvm_spark = spark._jvm.org.apache.spark

    writable_rdd = jsc.sequenceFile(
        path, *(_writable_class(spark, data_type) for data_type in storage_types)
    )
    conf = jvm_spark.util.SerializableConfiguration(jsc.hadoopConfiguration())
    to_java = jvm_spark.api.python.WritableToJavaConverter(jsc.broadcast(conf))
    pair_rdd = jvm_spark.api.python.PythonHadoopUtil.convertRDD(
        writable_rdd.rdd(), to_java, to_java
    )
    records_df = DataFrame(
        spark._jsparkSession.createDataset(pair_rdd, encoder).toDF(), spark
    )
    value_expr = records_df[1]
    if isinstance(declared_types[1], ArrayType):
        value_expr = F.sort_array(F.map_entries(value_expr))["value"]
    return records_df.select(records_df[0].alias(key_col), value_expr.alias(value_col))


def _to_storage_type(kind: DataType) -> DataType:
    return (
        MapType(IntegerType(), kind.elementType)
        if isinstance(kind, ArrayType)
        else kind
    )


def _pair_encoder(spark: SparkSession, key_type: DataType, value_type: DataType):
    """Build the Spark encoder that converts between rows and pairs of Java objects."""
    sql = spark._jvm.org.apache.spark.sql

    def get_scalar_encoder(kind: DataType):
        if kind.simpleString() not in RECORD_TYPES:
            raise TypeError(f"{kind.simpleString()} is not among {list(RECORD_TYPES)}")
        return getattr(sql.Encoders, RECORD_TYPES[kind.simpleString()][0])()

    if not isinstance(value_type, MapType):
        return sql.Encoders.tuple(
            get_scalar_encoder(key_type), get_scalar_encoder(value_type)
        )
    map_tag = spark._jvm.scala.reflect.ClassTag.apply(
        spark._jvm.Class.forName("java.util.Map")
    )
    map_encoder_cls = getattr(sql.catalyst.encoders, "AgnosticEncoders$MapEncoder")
    value_encoder = map_encoder_cls(
        map_tag,
        get_scalar_encoder(value_type.keyType),
        get_scalar_encoder(value_type.valueType),
        True,
    )
    return sql.Encoders.tuple(get_scalar_encoder(key_type), value_encoder)


def _writable_class(spark: SparkSession, kind: DataType):
    class_name = (
        "MapWritable"
        if isinstance(kind, MapType)
        else RECORD_TYPES[kind.simpleString()][1]
    )
    return getattr(spark._jvm.org.apache.hadoop.io, class_name)().getClass()
