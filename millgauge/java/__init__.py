"""Java UDFs for the few operations that the JVM supports but Spark SQL does not expose.

Each UDF is one source file in this package. It is compiled on first use with Janino, the compiler Spark bundles for
code generation, and Spark distributes the class to executors. This works in any session with no build or install step.
"""

import io
import threading
import zipfile
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_lock = threading.Lock()


def call_java(
    spark: SparkSession, class_name: str, return_type: str, *args: Column | str
) -> Column:
    """Call the UDF in ``<class_name>.java`` on ``args``, registering it with ``return_type`` on first use."""
    udf_name = f"millgauge_{class_name.lower()}"
    java_session = spark._jsparkSession
    with _lock:
        if not spark.catalog.functionExists(udf_name):
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(
                (files(__package__) / f"{class_name}.java").read_text("utf-8")
            )
            java_session.addArtifact(
                _build_jar(compiler.getBytecodes()), f"{udf_name}.jar"
            )
            java_udf = (
                compiler.getClassLoader()
                .loadClass(f"millgauge.{class_name}")
                .newInstance()
            )
            java_session.udf().register(
                udf_name,
                java_udf,
                java_session.parseDataType(DataType.fromDDL(return_type).json()),
            )
    return F.call_udf(udf_name, *args)


def _build_jar(classes: Mapping[str, bytes]) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as jar:
        for class_name, bytecode in classes.items():
            jar.writestr(
                zipfile.ZipInfo(class_name.replace(".", "/") + ".class"), bytecode
            )
    return buffer.getvalue()
