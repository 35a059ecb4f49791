"""Storage for the tables and models that the jobs produce.

Every write goes to a new directory, ``<table>/<version>/load_name=<name>/load_try=<id>``, and is committed once Spark
writes its ``_SUCCESS`` marker. An interrupted job therefore never exposes partial output, and nothing is ever
overwritten or deleted. Only one job at a time may merge into or replace a given table.

Streams write indefinitely, so their micro-batches (polls) are partitioned by the digits of the batch ID, under
``<table>/polls/<version>/load_name=<stream>/tier3=.../tier0=...``. A full directory is compacted into a single rollup
load that readers use instead. A reader thus lists and opens only a few dozen directories, however long the stream ran.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millgauge.operators.groups import join_lookup
from millgauge.session import run_concurrently, get_shared_folder
from millgauge.sources.filesystem import glob_paths, touch
from millgauge.sources.tables import create_small_table

# Load name prefixes: a snapshot starts a new table version; a revision replaces the rows of specific groups.
_SNAPSHOT, _REVISION = "snapshot", "revision"

# Camera streams look up a few photos at a time. These options give tables with an image_id column small row groups,
# each with an appropriately sized Bloom filter, so Spark skips row groups that contain none of the requested IDs.
_IMAGE_LOOKUP_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 2**17,
    "parquet.bloom.filter.enabled#image_id": True,
    "parquet.bloom.filter.fpp#image_id": 1e-5,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#image_id": 10,
}

_POLLS_PER_FOLDER = 32
_TIERS = ["tier3", "tier2", "tier1", "tier0"]


class Warehouse:
    """Parquet tables and saved models under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, f"{get_shared_folder(spark)}/warehouse-{uuid.uuid4().hex}")

    def exists(self, table: str) -> bool:
        """Return whether ``table`` has any committed write."""
        return bool(self._finished(table)) or any(self._finished_polls(table, 0))

    def read(
        self, table: str, schema: str | StructType | None = None, polls: bool = True
    ) -> DataFrame:
        """Read the table using ``schema`` if given, or the merged schema of all its loads otherwise.

        A missing table reads as empty if ``schema`` is given and raises an error otherwise. Set ``polls`` to False
        to exclude rows written by streams.
        """
        version = self._version(table)
        stream_paths = list(self._finished_polls(table, version)) if polls else []
        paths_by_base = {
            version: self._finished(table, version),
            f"polls/{version}": stream_paths,
        }
        dfs = (
            self._read(f"{self.root}/{table}/{base}", paths, schema)
            for base, paths in paths_by_base.items()
            if paths
        )
        if dfs := [df for df in dfs if df is not None]:
            return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        if schema is None:
            raise FileNotFoundError(f"{self.root} has no table {table}")
        return create_small_table(self.spark, [], schema)

    def append(
        self, table: str, df: DataFrame, load: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` as the load named ``load``. Do nothing if a load of that name is already committed."""
        if not self._finished(table, load=load):
            self._write(df, self._new_folder(table, load), partition_by)

    def append_poll(
        self,
        table: str,
        df: DataFrame,
        stream_name: str,
        batch_id: int,
        partition_by: Sequence[str] = (),
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
        roll_up: bool = True,
    ) -> None:
        """Append ``df`` as micro-batch ``batch_id`` of ``stream_name``, unless that batch is already committed.

        A stream must append to its table in every micro-batch, even an empty one. ``compact_fn`` can shrink a rollup,
        e.g. by dropping superseded rows. Disable ``roll_up`` to avoid rewriting large rows such as photos.
        """
        digits = [batch_id]
        for _ in _TIERS[1:]:
            digits[:1] = divmod(digits[0], _POLLS_PER_FOLDER)
        segments = [
            f"load_name={stream_name}",
            *(f"{tier}={digit}" for tier, digit in zip(_TIERS, digits)),
        ]
        base_path = f"{self.root}/{table}/polls/{self._version(table)}"
        if not self._complete("/".join([f"{self.root}/{table}/polls/*", *segments])):
            self._write(
                df, _new_attempt_path("/".join([base_path, *segments])), partition_by
            )
        for depth in reversed(range(1, len(_TIERS))):
            if not roll_up or digits[depth] < _POLLS_PER_FOLDER - 1:
                break
            tier_path = "/".join([base_path, *segments[: depth + 1]])
            if len(load_paths := list(self._loads_under(tier_path, depth))) > 1:
                batches_df = self._read(base_path, load_paths, df.schema)
                rollup_df = (compact_fn(batches_df) if compact_fn else batches_df).hint(
                    "rebalance"
                )
                self._write(
                    rollup_df,
                    _new_attempt_path(_get_rollup_path(tier_path, depth)),
                    partition_by,
                )

    def merge(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert the rows whose ``keys`` are not yet in the table, and return the updated table."""
        new_df = df
        if self.exists(table):
            new_df = join_lookup(
                df,
                self.read(table, df.schema).select(*keys).distinct(),
                keys,
                "left_anti",
            )
        self._write(new_df, self._new_folder(table, "merge"), partition_by)
        return self.read(table, df.schema)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a new table version and return it. Readers see the old version until the write commits."""
        self._write(df, self._new_folder(table, _SNAPSHOT), partition_by)
        return self.read(table, df.schema)

    def upsert(self, table: str, df: DataFrame, groups_df: DataFrame) -> DataFrame:
        """Replace the rows of the groups in ``groups_df`` with ``df``, keep all others, and return the rows written.

        ``groups_df`` holds only the key columns, the same on every call, and may list groups that no longer have rows.
        Only ``df`` and the group keys are written; older rows of those groups are filtered out on read.
        """
        if not self.exists(table):
            return self.replace(table, df)
        path = self._new_folder(table, f"{_REVISION}{len(self._finished(table)):09}")
        self._write(groups_df.distinct(), _get_groups_path(path), ())
        self._write(df, path, ())
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Run ``replace`` on several tables concurrently."""
        return run_concurrently(
            self.spark,
            [partial(self.replace, table, df) for table, df in tables.items()],
        )

    def save_model(
        self, name: str, model: PipelineModel, run_id: str = "", **reports: DataFrame
    ) -> str:
        """Save ``model`` as the latest version of ``name`` and return its path.

        ``saved_by`` looks up that path by ``run_id``. Each of ``reports`` is stored as a table ``<name>_<report>``.
        """
        path = self._new_folder(name, _SNAPSHOT + run_id)
        report_tables = {
            f"{name}_{report_name}": df for report_name, df in reports.items()
        }
        run_concurrently(
            self.spark,
            [partial(model.save, path), partial(self.replace_all, **report_tables)],
        )
        touch(self.spark, f"{path}/_SUCCESS")
        return path

    def saved_by(self, name: str, run_id: str) -> str | None:
        """Return the path of the version of model ``name`` saved by ``run_id``, or None if there is none."""
        return next(iter(self._finished(name, load=_SNAPSHOT + run_id)), None)

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest version of model ``name``."""
        paths = self._finished(name, self._version(name))
        if not paths:
            raise FileNotFoundError(f"{self.root} has no model {name}")
        return PipelineModel.load(paths[0])

    def _read(
        self, base_path: str, paths: Sequence[str], schema: str | StructType | None
    ) -> DataFrame | None:
        """Read the loads, or return None if the schema cannot be inferred (an empty partitioned load has no files)."""
        reader = self.spark.read.option("basePath", base_path)
        reader = (
            reader.option("mergeSchema", "true")
            if schema is None
            else reader.schema(schema)
        )
        try:
            df = reader.parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None
        if group_paths := [
            _get_groups_path(path)
            for path in paths
            if f"/load_name={_REVISION}" in path
        ]:
            groups_df = self.spark.read.option(
                "basePath", f"{base_path}/groups"
            ).parquet(*group_paths)
            keys = groups_df.drop("load_name", "load_try").columns
            latest_df = groups_df.groupBy(*keys).agg(
                F.max("load_name").alias("_latest")
            )
            df = (
                join_lookup(df, latest_df, keys)
                .filter("_latest IS NULL OR load_name = _latest")
                .drop("_latest")
            )
        return df.drop("load_name", *_TIERS, "load_try")

    def _complete(self, load_path: str) -> list[str]:
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in glob_paths(self.spark, f"{load_path}/*/_SUCCESS")
        ]

    def _finished(
        self, table: str, version: int | str = "*", load: str = "*"
    ) -> list[str]:
        return self._complete(f"{self.root}/{table}/{version}/load_name={load}")

    def _finished_polls(self, table: str, version: int) -> Iterator[str]:
        for stream_path in glob_paths(
            self.spark, f"{self.root}/{table}/polls/{version}/load_name=*"
        ):
            yield from self._loads_under(stream_path, 0)

    def _loads_under(self, path: str, depth: int) -> Iterator[str]:
        """Yield the rollup of the directory at tier ``depth`` if it has one, or else the committed loads below it."""
        if rollup_paths := self._complete(_get_rollup_path(path, depth)):
            yield rollup_paths[0]
        elif depth == len(_TIERS) - 1:
            yield from self._complete(f"{path}/{_TIERS[depth]}=[0-9]*")
        else:
            for child_path in glob_paths(self.spark, f"{path}/{_TIERS[depth]}=[0-9]*"):
                yield from self._loads_under(child_path, depth + 1)

    def _version(self, table: str) -> int:
        return max(
            (
                int(path.split("/")[-3])
                for path in self._finished(table, load=f"{_SNAPSHOT}*")
            ),
            default=0,
        )

    def _new_folder(self, table: str, load: str) -> str:
        version = self._version(table) + load.startswith(_SNAPSHOT)
        return _new_attempt_path(f"{self.root}/{table}/{version}/load_name={load}")

    @staticmethod
    def _write(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = (
            writer.options(**_IMAGE_LOOKUP_WRITE_OPTIONS)
            if "image_id" in df.columns
            else writer
        )
        writer.parquet(path, partitionBy=list(partition_by))


def _new_attempt_path(load_path: str) -> str:
    return f"{load_path}/load_try={uuid.uuid4()}"


def _get_groups_path(attempt_path: str) -> str:
    version_path, *load_segments = attempt_path.rsplit("/", 2)
    return "/".join([version_path, "groups", *load_segments])


def _get_rollup_path(path: str, depth: int) -> str:
    return path + "".join(f"/{tier}=all" for tier in _TIERS[depth:])
