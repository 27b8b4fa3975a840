"""Crash-safe, in-place replacement of a table's partition folders.

The new folders are fully staged under ``_rewrites/RUN/new`` before the table is modified. Each existing folder is
then moved to ``_rewrites/RUN/superseded`` and its replacement is moved into place. Superseded data is retained so a
change can be rolled back. Readers ignore ``_rewrites``, like any name with a leading underscore. Run only one
maintenance job per table at a time.
"""

import uuid
from collections.abc import Callable

from signalmill.sources.storage import Folder, Writer

REWRITES_DIR = "_rewrites"


def _new_rewrite_path() -> str:
    return f"{REWRITES_DIR}/{uuid.uuid4().hex}"


def _move_foreign_files(table: Folder, source_dir: str, dest_dir: str) -> None:
    table.move_missing(
        {
            f"{source_dir}/{file}": f"{dest_dir}/{file}"
            for file in table.foreign_files(source_dir)
        }
    )


def replace_folders(
    table: Folder,
    pattern: str,
    write: Writer,
    should_replace: Callable[[str], bool] = lambda folder: True,
) -> list[str]:
    """Stage new folders with ``write``, swap those matching the pattern into the table, and return their names.

    ``should_replace`` is called immediately before each folder is replaced. Non-Parquet files keep their paths.
    """
    run_dir = _new_rewrite_path()
    write(table.path_of(f"{run_dir}/new"))
    replaced = []
    for folder in filter(should_replace, table.find(pattern, under=f"{run_dir}/new")):
        if table.exists(folder):
            table.move(folder, f"{run_dir}/superseded/{folder}")
            _move_foreign_files(
                table, f"{run_dir}/superseded/{folder}", f"{run_dir}/new/{folder}"
            )
        table.move(f"{run_dir}/new/{folder}", folder)
        replaced.append(folder)
    return replaced


def soft_delete_folders(
    table: Folder,
    folders: list[str],
    get_files_to_restore: Callable[[Folder], list[str]],
) -> None:
    """Remove folders from a table without replacing them, retaining their contents as superseded data.

    ``get_files_to_restore`` lists the files to move back into the table. It is called only after the folders have
    been moved out and can no longer receive new files. Any interrupted soft delete is completed in the same way.
    """
    run_dir = _new_rewrite_path()
    for folder in folders:
        table.move(folder, f"{run_dir}/leaving/{folder}")
    for trash_dir in table.find(f"{REWRITES_DIR}/*/leaving"):
        table.move_missing(
            {
                f"{trash_dir}/{file}": file
                for file in get_files_to_restore(table.subfolder(trash_dir))
            }
        )
        table.move(trash_dir, f"{trash_dir.removesuffix('leaving')}superseded")


def recover_interrupted_replacements(table: Folder, pattern: str) -> None:
    """Complete any replacement that was interrupted between its two moves. Call this before reading the table."""
    for staged_path in table.find(f"*/new/{pattern}", under=REWRITES_DIR):
        run_id, _, folder = staged_path.split("/", 2)
        old, new = (
            f"{REWRITES_DIR}/{run_id}/superseded/{folder}",
            f"{REWRITES_DIR}/{staged_path}",
        )
        if table.exists(old):
            _move_foreign_files(table, old, new)
            # Move files individually, because a streaming job may have recreated the folder in the meantime.
            files = [
                *table.find("*.parquet", under=new),
                *table.foreign_files(new),
                *table.find("_*/*.parquet", new),
            ]
            table.move_missing({f"{new}/{file}": f"{folder}/{file}" for file in files})
