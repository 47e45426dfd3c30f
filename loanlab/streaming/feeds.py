"""Noticing that a file a stream has already read was replaced.

The file source remembers paths, so it never reads a path twice, whatever happened to
the file. Streams over a feed therefore keep their checkpoints and tables in a folder of
one generation of the feed. New files go on with the same generation; a file that
changed or vanished begins a new one, which reads the whole feed again.
"""

from __future__ import annotations

import hashlib
import uuid

from loanlab.sources.tables import TableStore


def generation_store(store: TableStore, feed: str, files: list[str]) -> TableStore:
    """The store for what streams make of ``feed``, whose ``files`` are given with their sizes and times."""
    digest = hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:16]
    name = f"{feed}_files"
    latest = store.latest_version(name)
    generation, known = latest.rsplit("-", 1)[-1].split(".") if latest else ("", "")
    if known != digest:
        if not latest or not {r["file"] for r in store.read(name, latest).collect()} <= set(files):
            generation = uuid.uuid4().hex[:12]
        rows = store.spark.createDataFrame([(f,) for f in files], "file string").coalesce(1)
        store.write(name, rows, tag=f"{generation}.{digest}")
    return TableStore(store.spark, store.path(f"{feed}-{generation}"))
