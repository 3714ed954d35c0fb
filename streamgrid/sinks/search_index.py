"""Deliver documents to a search index with the bulk protocol.

Documents are ``(action, doc)`` string pairs, as built by
``streamgrid.operators.documents``. They are sent from the executors, one
HTTP request per ``batch_size`` documents (1 by default, as a flush after
every document), or written as newline-delimited bulk files. The transport
is a parameter, so the sending path runs unchanged against any callable
that accepts one bulk body.
"""

from __future__ import annotations

import json
import re
import urllib.request
import uuid
from collections.abc import Callable, Iterable

from pyarrow import fs
from pyspark.sql import DataFrame

from streamgrid.operators.documents import bulk_lines
from streamgrid.session import ship_package


def check_reply(reply: bytes) -> None:
    """Raise if the search cluster took a bulk request but refused some of its documents."""
    result = json.loads(reply or b"{}")
    if result.get("errors"):
        refused = [action["error"] for item in result.get("items", []) for action in item.values() if action.get("error")]
        raise RuntimeError(f"{len(refused)} documents refused, first: {refused[:1]}")


def http_transport(url: str, timeout: float = 30.0) -> Callable[[str], None]:
    """POST a bulk body to ``<url>/_bulk``; raises on an HTTP or item error so the task retries."""
    endpoint = url.rstrip("/") + "/_bulk"

    def send(body: str) -> None:
        req = urllib.request.Request(endpoint, data=body.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            check_reply(resp.read())

    return send


def bulk_bodies(pairs: Iterable[tuple[str, str]], batch_size: int) -> Iterable[str]:
    """Group ``(action, doc)`` pairs into bulk bodies of ``batch_size`` documents."""
    body: list[str] = []
    n = 0
    for action, doc in pairs:
        body.append(action)
        body.append(doc)
        n += 1
        if n == batch_size:
            yield "\n".join(body) + "\n"
            body, n = [], 0
    if body:
        yield "\n".join(body) + "\n"


def send_bulk(bulk: DataFrame, transport_factory: Callable[[], Callable[[str], None]],
              batch_size: int = 1) -> None:
    """Send ``(action, doc)`` rows from the executors, ``batch_size`` documents per request.

    ``transport_factory`` is called once per partition on the executor, so
    connections are never shipped from the driver.
    """

    def per_partition(rows):
        send = transport_factory()
        for body in bulk_bodies(((r["action"], r["doc"]) for r in rows), batch_size):
            send(body)

    ship_package(bulk.sparkSession)
    bulk.select("action", "doc").foreachPartition(per_partition)


def write_bulk_files(bulk: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write newline-delimited bulk files: each action line directly followed by its document."""
    bulk_lines(bulk).write.mode(mode).text(folder)


def folder_transport(folder: str) -> Callable[[], Callable[[str], None]]:
    """A transport factory that records each bulk request as one file in ``folder``.

    For dry runs. ``folder`` is a path or URI that every executor can write
    to; each request becomes its own ``.ndjson`` file, so retries never mix bodies.
    """

    def factory() -> Callable[[str], None]:
        # Spark writes local URIs with one slash, "file:/path".
        path = folder.removeprefix("file:") if folder.startswith("file:/") else folder
        files, root = fs.FileSystem.from_uri(re.sub("^/+", "/", path))
        files.create_dir(root)

        def send(body: str) -> None:
            with files.open_output_stream(f"{root}/request-{uuid.uuid4().hex}.ndjson") as out:
                out.write(body.encode("utf-8"))
        return send

    return factory
