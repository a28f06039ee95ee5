"""Session-level helpers: where jobs keep their outputs, and small file-system calls.

Jobs that write tables (stores, quarantines, streaming checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``: it is shared by
every executor, unlike a machine-local temporary folder.

File-system calls go through Hadoop's ``FileSystem`` so that the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    A session with neither is an error: a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write tables need a folder "
        "shared by all executors"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (it needs a checkpoint folder)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/sentvault/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def compressed_suffixes(spark: SparkSession) -> list[str]:
    """Endings of the file names that this session's readers decompress."""
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    codecs = hadoop.io.compress.CompressionCodecFactory.getCodecClasses(conf)
    return [hadoop.util.ReflectionUtils.newInstance(codec, conf).getDefaultExtension() for codec in codecs]


class HadoopFS:
    """Tiny wrapper over Hadoop's FileSystem for the few calls a commit needs."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        conf = spark._jsc.hadoopConfiguration()
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._root.getFileSystem(conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p))

    def any_match(self, pattern: str) -> bool:
        return len(self._fs.globStatus(self._path(pattern)) or []) > 0

    def folders(self, pattern: str) -> list[str]:
        """The folders that ``pattern`` matches."""
        return [str(s.getPath().toString()) for s in self._fs.globStatus(self._path(pattern)) or [] if s.isDirectory()]

    def total_size(self, paths: list[str], looked_at: int = 1000) -> int:
        """Bytes of all files in ``paths``, estimated from every n-th when there are more than ``looked_at``."""
        some = paths[:: max(1, len(paths) // looked_at)]
        sizes = [self._fs.getFileStatus(self._path(p)).getLen() for p in some]
        return sum(sizes) * len(paths) // max(len(some), 1)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_atomic(self, path: str, text: str) -> None:
        """Write ``text`` to a hidden temporary file, then rename it into place.

        The rename fails when ``path`` already exists, so two writers cannot
        both commit the same version.
        """
        final = self._path(path)
        tmp = self._path(f"{final.getParent().toString()}/.{final.getName()}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise RuntimeError(f"could not commit {path}: it exists already")
