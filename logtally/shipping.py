"""Make the library importable in the executors' Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from logtally.folders import create_application_folder

_ARCHIVE = "logtally-modules.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to all current and future executors, once per application.

    This is a no-op if the library already runs from an archive, as it does under ``--py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_application_folder(spark, "modules")
    folder.write_note(_ARCHIVE, buffer.getvalue())
    sc.addPyFile((folder / _ARCHIVE).uri())
