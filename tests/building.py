"""Builders for small test inputs. All carriers, locations and readings are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalmill.schemas import MEASUREMENT_SCHEMA, MESSAGE_SCHEMA

HEADER = "hour,operator,network,provider,activity,postal_code,signal,precission,status,description"
# In the test session's time zone, the hour from 02:00 on this day is skipped by a DST transition.
START = datetime(2024, 3, 10, 2)
RECORD = {
    "timestamp": "2024-03-10 02:00:00",
    "operator": "alpha",
    "network": "4G",
    "provider": "gps",
    "activity": "STILL",
    "postal_code": "08001",
    "signal": 20.0,
    "precision": 4.0,
    "status": "up",
}
SMALL_LOG = [
    HEADER,
    "10:00:01,alpha,4G,gps,STILL,08001,10,4,up,ok",
    "10:00:02,alpha,4G,fused,STILL,08001,20,8,up,ok",
    "10:00:03,Alpha,3G,gps,ON_FOOT,08001,30,6,down,ok",
    "10:00:04,beta,empty_values,GPS,STILL,08002,5,2,up,ok",
    "10:00:05,,4G,gps,STILL,08002,7,3,up,no carrier",
    '10:00:06,"  ",4G,fused,STILL,08002,9,1,up,blank carrier',
    '10:00:07,beta,2G,fused,STILL,"  ",15,2,up,blank postal code',
    "10:00:08,beta,2G,fused,STILL,08002,weak,2,up,bad signal",
    "10:00:09,alpha,4G,gps,STILL,08001,40,,up,no precision",
    "10:00:10,beta,4G,fused,STILL,08002,10,2,,no status",
]


def time_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def create_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a single-partition DataFrame. Uses Arrow so that later actions do not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def measurements(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one archived record per dict of ``RECORD`` overrides, with IDs starting at 1."""
    rows = [
        {"record_id": i, "arrived_at": START, **RECORD, **override}
        for i, override in enumerate(overrides, 1)
    ]
    return create_dataframe(spark, rows, MEASUREMENT_SCHEMA)


def payload(**overrides) -> bytes:
    return json.dumps({**RECORD, **overrides}).encode()


def messages(spark: SparkSession, *overrides: dict, first_id: int = 1) -> DataFrame:
    """Build one message per dict of column overrides. The default payload is ``RECORD``."""
    defaults = {"message_key": "alpha", "arrived_at": START, "payload": payload()}
    rows = [
        {"message_id": i, **defaults, **override}
        for i, override in enumerate(overrides, first_id)
    ]
    return create_dataframe(spark, rows, MESSAGE_SCHEMA)


def write_log(path: Path, lines: list[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def data_files(table_path: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files visible to readers of the table."""
    files = (
        file.relative_to(table_path) for file in Path(table_path).rglob("*.parquet")
    )
    return {
        str(file)
        for file in files
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }
