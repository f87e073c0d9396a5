"""Distributed extraction of archives into a staging folder.

Tasks stream members into temporary files, and Spark commits a manifest listing them. Only files in
the manifest, from archives verified as intact, are read or moved to their final paths. A corrupt
archive or a lost executor therefore cannot cause a partial file or archive to be loaded.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmood.operators.joins import anti_join
from reelmood.runtime import materialize
from reelmood.sources.files import HadoopFileSystem, resolve_task_filesystem
from reelmood.sources.members import DamagedArchiveError, Member, open_members

OK = "ok"
UNSAFE = "unsafe"
UNREADABLE = "unreadable"
NO_MEMBERS = "no_members"

_TEMP_FOLDER = "_drafts"
_NAME_TOO_LONG_PATTERN = re.compile("too ?long", re.IGNORECASE)

_MANIFEST = pa.schema(
    dict.fromkeys(["source", "archive", "uri", "member_name", "status"], pa.string())
    | {"size_bytes": pa.int64()}
    | dict.fromkeys(["sha256", "path", "draft"], pa.string())
)


def extract_archives(
    archives: DataFrame, folder: str, only: str | None = None
) -> DataFrame:
    """Extract the files from `landing.list_archives` and return a manifest with a row per member.

    Each member, or just the one named by `only`, is written unchanged to a temporary file in
    `folder`, recorded in the `draft` column. `status` is `OK`, or `UNSAFE` for a member skipped
    because its path would escape the folder. An archive that is even partly `UNREADABLE`, or has
    `NO_MEMBERS`, gets one row with a null member name. For duplicate names, the last is kept.
    """
    fs = HadoopFileSystem(archives.sparkSession, folder)
    fs.make_folder(f"{folder}/{_TEMP_FOLDER}")
    extract_batches = partial(_draft_all, fs.qualify(folder), only)
    manifest = materialize(
        archives.mapInArrow(extract_batches, from_arrow_schema(_MANIFEST))
    )
    unreadable = manifest.where(F.col("status") == UNREADABLE)
    return materialize(
        anti_join(manifest, unreadable, "uri").unionByName(unreadable.distinct())
    )


def list_member_files(manifest: DataFrame) -> DataFrame:
    """List the files written by `extract_archives`, each named `<archive>/<member name>`."""
    return manifest.where(F.isnotnull("draft")).select(
        "source",
        "archive",
        F.concat_ws("/", "archive", "member_name").alias("file_name"),
        F.col("draft").alias("uri"),
        F.col("size_bytes").alias("size"),
    )


def unpack_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Run `extract_archives` and move each member to `<folder>/<source>/<archive>/<member name>`.

    The manifest's `path` is the destination, relative to `folder`. A sanitized name is used
    only if the member name is not a valid file path or the file system rejects it as too long.
    """
    manifest = extract_archives(archives, folder).select(_MANIFEST.names)
    move_batches = partial(
        _move_all, HadoopFileSystem(archives.sparkSession, folder).qualify(folder)
    )
    repartitioned = manifest.repartition(
        archives.sparkSession.sparkContext.defaultParallelism, "draft"
    )
    return materialize(
        repartitioned.mapInArrow(move_batches, manifest.schema).drop("draft")
    )


def _draft_all(
    target: str, only: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for archive in batch.to_pylist():
            try:
                with open_members(archive["uri"], archive["file_name"]) as members:
                    member_rows = list(_extract_split(archive, members, target, only))
            except DamagedArchiveError:
                member_rows = [{"status": UNREADABLE}]
            rows += [archive | row for row in member_rows]
        yield pa.RecordBatch.from_pylist(rows, _MANIFEST)


def _extract_split(
    archive: dict, members: list[Member], target: str, only: str | None
) -> Iterator[dict]:
    if not members and archive["share"] == 0:
        yield {"status": NO_MEMBERS}
    last_by_name = {member.name: member for member in members}
    folders = {
        str(parent) for name in last_by_name for parent in PurePosixPath(name).parents
    }
    for member in members[archive["share"] :: archive["shares"]]:
        row = {"member_name": member.name, "status": UNSAFE if member.is_unsafe else OK}
        if last_by_name[member.name] is not member:
            member.verify()
        elif member.is_unsafe or only not in (None, member.name):
            member.verify()
            yield row
        else:
            path = _build_member_path(
                archive,
                member.name,
                plain=not _is_valid_file_path(member.name, folders),
            )
            yield row | {"path": path} | _extract_member(member, target)


def _extract_member(member: Member, target: str) -> dict:
    fs, root = resolve_task_filesystem(target)
    temp_path = f"{_TEMP_FOLDER}/{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with fs.open_output_stream(f"{root}/{temp_path}", compression=None) as file:
        for chunk in member.chunks():
            digest.update(chunk)
            file.write(chunk)
        size = file.tell()
    return {
        "draft": f"{target}/{temp_path}",
        "size_bytes": size,
        "sha256": digest.hexdigest(),
    }


def _move_all(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in filter(itemgetter("draft"), rows):
            try:
                _move_to_final_path(row, target)
            except OSError as error:
                if not _NAME_TOO_LONG_PATTERN.search(str(error)):
                    raise
                row["path"] = _build_member_path(row, row["member_name"], plain=True)
                _move_to_final_path(row, target)
        yield pa.RecordBatch.from_pylist(rows, _MANIFEST)


def _move_to_final_path(row: dict, target: str) -> None:
    fs, root = resolve_task_filesystem(target)
    temp_path = root + row["draft"].removeprefix(target)
    final_path = f"{root}/{row['path']}"
    fs.create_dir(posixpath.dirname(final_path))
    try:
        fs.move(temp_path, final_path)
    except FileNotFoundError:
        # An earlier attempt of this task may have moved the file already.
        if not fs.get_file_info(final_path).is_file:
            raise


def _is_valid_file_path(name: str, folders: set[str]) -> bool:
    """Return False for paths like `a//b`, or that collide with a folder (`a` if `a/b` exists)."""
    return name not in folders and not {"", "."}.intersection(name.split("/"))


def _build_member_path(archive: dict, member_name: str, plain: bool) -> str:
    """Build a member's destination path.

    If `plain` is set, sanitize the name to be short and unique but still recognisable.
    """
    if plain:
        slug = re.sub(r"[^A-Za-z0-9.]+", "-", member_name)[-120:]
        member_name = f"{hashlib.sha256(member_name.encode()).hexdigest()[:32]}-{slug}"
    return posixpath.join(archive["source"], archive["archive"], member_name)
