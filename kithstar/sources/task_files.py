"""Resolve Hadoop paths to PyArrow file systems so that tasks can read and write files directly."""

import logging
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from kithstar.session import pickle_module_by_value

logger = logging.getLogger(__name__)

# Maps Hadoop URI schemes to their PyArrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

HADOOP_PATH = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/]*))?(.*)", re.DOTALL
)


def to_arrow_uri(path: str) -> str:
    """Convert an unescaped Hadoop path to a PyArrow URI, or to a plain path if it is local."""
    scheme, authority, file_path = HADOOP_PATH.fullmatch(path).groups("")
    if scheme in ("", "file"):
        return file_path
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(file_path)}"


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow file system and a path within it."""
    uri = to_arrow_uri(path)
    return FileSystem.from_uri(uri) if "://" in uri else (LocalFileSystem(), uri)


def is_reachable(path: str) -> bool:
    """Return whether PyArrow has a client and credentials for a fully qualified path, logging the reason if not."""
    try:
        fs, arrow_path = resolve_arrow_path(path)
        fs.get_file_info(arrow_path)
    except (OSError, pa.ArrowException) as error:
        logger.warning(
            "PyArrow cannot reach %s, so very long lines are handled whole: %s",
            path,
            error,
        )
        return False
    return True


pickle_module_by_value(__name__)
