"""List the files in the landing zone before loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from loadloom.sources.folder import Folder

_FOLDER_AND_NAME = r"(?s)\A(?:([^/]*)/)?(.*)"


def list_landing_folders(root: Folder) -> DataFrame:
    """Return each file's top-level folder, size and modification time without opening it.

    ``folder`` is empty for a file directly in the root.
    """
    return root.files().select(
        regexp_extract("file_name", _FOLDER_AND_NAME, 1).alias("folder"),
        regexp_extract("file_name", _FOLDER_AND_NAME, 2).alias("file_name"),
        "size_bytes",
        "last_modified",
    )
