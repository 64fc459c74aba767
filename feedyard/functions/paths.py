"""Path expressions over object keys (relative paths inside a bucket or root folder)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_prefix(folder: str) -> str:
    """A folder as a key prefix that always ends in ``/``.

    Matching on the folder with its slash keeps look-alike siblings
    (``checks_old/`` beside ``checks/``) out.
    """
    return folder if folder.endswith("/") else folder + "/"


def under_folder(key: Column | str, folder: str) -> Column:
    """True when the key lies in ``folder`` or one of its subfolders."""
    return _col(key).startswith(folder_prefix(folder))


def relative_to(key: Column | str, folder: str) -> Column:
    """The part of the key below ``folder`` (may keep a subfolder)."""
    return F.substring(_col(key), len(folder_prefix(folder)) + 1, 1 << 30)


def basename(key: Column | str) -> Column:
    """Text after the last ``/``; the whole key when it has none. Nothing is decoded."""
    return F.substring_index(_col(key), "/", -1)


def archive_key(key: Column | str, feed: Column | str, landing: str, archive: str) -> Column:
    """Archive location that keeps feeds and subfolders apart.

    ``<archive>/<feed>/<path below the landing folder>``.
    """
    return F.concat(F.lit(folder_prefix(archive)), _col(feed), F.lit("/"), relative_to(key, landing))


def decoded_file_uri(uri: Column | str) -> Column:
    """Percent-decode a file URI as Spark reports it in ``_metadata.file_path``.

    ``+`` is protected first: in a URI path it is a literal plus sign, while a
    form decoder would turn it into a space.
    """
    return F.url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))


def key_below_root(path: Column | str, root: str) -> Column:
    """Object key of a decoded file path: the text after ``root/``."""
    r = strip_scheme(root).rstrip("/") + "/"
    p = _col(path)
    return F.substring(p, F.instr(p, r) + len(r), 1 << 30)


def strip_scheme(root: str) -> str:
    """``file:/x``, ``file:///x`` and ``/x`` all give ``/x``; other schemes are kept."""
    if root.startswith("file://"):
        return root[len("file://"):]
    if root.startswith("file:"):
        return root[len("file:"):]
    return root


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
