"""Keep a reporting copy of a login table up to date through a topic.

The login table declares a flag ``sent`` with default false, the reporting table ``event_time`` as its
sort key.  A round adds new logins, publishes all rows whose flag is false, loads what was published
into the reporting table, and then marks those rows sent.

Every step of a round writes a folder of its own and is complete or done again as a whole.  So a
round may stop anywhere, or run twice: each login is published once and loaded once.  Marking rewrites
only the logins added since the last round, not the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.times import epoch, epoch_micros_to_timestamp
from millrace.operators.maintenance import update_where
from millrace.sources.fs import list_names, path_exists
from millrace.sources.sinks import create_table, with_declared
from millrace.sources.topics import decode_json, encode_json, read_topic, write_topic

KEY = ["partition", "offset"]
LOGIN = "partition int, offset bigint, username string, event_type string, event_time timestamp_ntz"
MESSAGE = "partition int, offset bigint, username string, event_type string, event_micros bigint"


@dataclass(frozen=True)
class LoginReplica:
    """The login table, the topic and the reporting table below ``root``."""

    spark: SparkSession
    root: str

    def _complete(self, path: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{path}/_SUCCESS")

    def _parts(self) -> dict[int, str]:
        """For each round that added logins, the folder with their newest state."""
        found = {}
        for name in list_names(self.spark, f"{self.root}/logins"):
            if name.startswith("round="):
                states = [s for s in ("sent", "added") if self._complete(f"logins/{name}/state={s}")]
                if states:
                    found[int(name.split("=")[1])] = f"logins/{name}/state={states[0]}"
        return found

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def logins(self) -> DataFrame:
        """The login table: its columns and the flag ``sent``."""
        return self._read(list(self._parts().values()), f"{LOGIN}, sent boolean")

    def report(self) -> DataFrame:
        """The reporting table, with the round that sent each login."""
        rounds = [n for n in list_names(self.spark, f"{self.root}/report") if n.startswith("sent_round=")]
        return self._read([f"report/{n}" for n in rounds], f"{LOGIN}, sent_round int")

    def run_round(self, number: int, new_logins: DataFrame) -> None:
        """Add ``new_logins`` as round ``number`` and send every login that wasn't sent yet."""
        create_table(self.spark, f"{self.root}/logins", f"{LOGIN}, sent boolean, round int, state string",
                     partition_by=["round", "state"], defaults={"sent": False})
        create_table(self.spark, f"{self.root}/report", f"{LOGIN}, sent_round int", partition_by=["sent_round"], sort_by=["event_time"])
        added = f"logins/round={number}/state=added"
        if not self._complete(added):
            rows = new_logins.select(*KEY, "username", "event_type", "event_time")
            with_declared(rows, f"{self.root}/logins").write.mode("overwrite").parquet(f"{self.root}/{added}")

        topic = f"topic/round={number}"
        if not self._complete(topic):
            micros = F.timestamp_diff("MICROSECOND", epoch(), F.col("event_time")).alias("event_micros")
            message = encode_json(*KEY, "username", "event_type", micros)
            waiting = self.logins().filter(F.col("sent") == F.lit(False))
            write_topic(waiting.select(message.alias("value")), f"{self.root}/{topic}", mode="overwrite")

        sent = read_topic(self.spark, f"{self.root}/{topic}").select(
            F.inline(F.array(decode_json(F.col("value"), StructType.fromDDL(MESSAGE))))
        )
        report = f"report/sent_round={number}"
        if not self._complete(report):
            second = F.date_trunc("second", epoch_micros_to_timestamp("event_micros")).cast("timestamp_ntz")
            rows = sent.select(*KEY, "username", "event_type", second.alias("event_time"), F.lit(number).alias("sent_round"))
            with_declared(rows, f"{self.root}/report").write.mode("overwrite").parquet(f"{self.root}/{report}")

        marks = sent.select(*KEY, F.lit(True).alias("published"))
        for source, folder in self._parts().items():
            if folder.endswith("state=added"):
                rows = self._read([folder], f"{LOGIN}, sent boolean").join(marks, KEY, "left")
                marked = update_where(rows, F.col("published"), {"sent": F.lit(True)}).drop("published")
                marked.write.mode("overwrite").parquet(f"{self.root}/logins/round={source}/state=sent")
