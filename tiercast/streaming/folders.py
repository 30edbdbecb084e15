"""File-based streaming sources, and replay of stored data through them to backfill a job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tiercast.operators.partitions import get_num_cores
from tiercast.sources.text_files import scan_text, write_lines
from tiercast.storage import file_system
from tiercast.streaming.job import StreamJob

DEFAULT_REPLAY_BATCHES = 2
# Split a backlog into micro-batches of this many bytes per core, so a failure reprocesses only one batch.
BATCH_BYTES_PER_CORE = 2**30


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive under a directory."""
    reader = _create_stream_reader(spark).option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * get_num_cores(spark)
    )
    return reader.schema(schema).parquet(input_dir, recursiveFileLookup=True)


def read_text_stream(
    spark: SparkSession, input_dir: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive under a directory. Files must appear atomically, e.g. by rename.

    ``max_bytes`` limits the micro-batch size. Leave it unset for chunked files, whose chunks must all be read in one batch.
    """
    return scan_text(
        _create_stream_reader(spark).options(
            **{"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        ),
        input_dir,
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest one, which could exclude moved files.
    return spark.readStream.option("maxFileAge", "36500d")


@dataclass(frozen=True)
class Replay:
    """Replay stored data on ``stream`` from batches staged under ``folder``."""

    folder: str
    stream: DataFrame

    @classmethod
    def of_table(
        cls, df: DataFrame, replay_dir: str, num_batches: int = DEFAULT_REPLAY_BATCHES
    ) -> "Replay":
        """Distribute rows across batches round-robin, regardless of timestamp or key."""
        batched = df.withColumn(
            "wave", pmod(monotonically_increasing_id(), num_batches)
        )
        batched.write.parquet(f"{replay_dir}/waves", partitionBy="wave")
        if not any(
            file_system.glob_paths(df.sparkSession, f"{replay_dir}/waves", "wave=*")
        ):
            df.write.parquet(f"{replay_dir}/waves/wave=0")
        return cls(
            replay_dir,
            read_parquet_stream(
                df.sparkSession,
                _create_input_dir(df.sparkSession, replay_dir),
                df.schema,
            ),
        )

    @classmethod
    def of_files(
        cls,
        lines: DataFrame,
        replay_dir: str,
        num_batches: int = DEFAULT_REPLAY_BATCHES,
    ) -> "Replay":
        """Stage a line table as text files, keeping each file within a single batch."""
        batched = lines.withColumn("wave", pmod(xxhash64("file_name"), num_batches))
        write_lines(batched, f"{replay_dir}/waves", subfolder="wave")
        return cls(
            replay_dir,
            read_text_stream(
                lines.sparkSession, _create_input_dir(lines.sparkSession, replay_dir)
            ),
        )

    @property
    def inbox(self) -> str:
        return f"{self.folder}/inbox"

    def deliver(self) -> bool:
        """Move the next staged batch into the input directory. Return ``False`` if none remain."""
        spark = self.stream.sparkSession
        batch_dir = next(
            file_system.glob_paths(spark, f"{self.folder}/waves", "wave=*"), None
        )
        if batch_dir:
            file_system.move(
                spark, batch_dir, f"{self.inbox}/wave-{batch_dir.rpartition('=')[2]}"
            )
        return batch_dir is not None

    def through(self, job: StreamJob) -> DataFrame:
        """Run the job on each staged batch, restarting from its checkpoint each time, and return the result."""
        while self.deliver():
            job.start(self.stream).awaitTermination()
        return job.result()


def _create_input_dir(spark: SparkSession, replay_dir: str) -> str:
    file_system.make_directory(spark, f"{replay_dir}/inbox")
    return f"{replay_dir}/inbox"
