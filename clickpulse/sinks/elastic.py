"""Bulk indexing into a search service over HTTP (the Elasticsearch ``_bulk`` API).

Executors send their own partitions: no document passes through the Spark
driver.  Each partition is cut into requests of at most ``max_actions``
documents.  A response can be HTTP 200 and still report failed items, so the
body is read.  Documents that a busy service turned away are sent again, and only
those, after pauses that grow.  Any other failure, or a service that stays busy,
fails the task; Spark then retries it, and because every document carries a
stable id a retry overwrites instead of duplicating.  A document that the service
refuses because it has a newer version is not a failure.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse import settings
from clickpulse.operators.documents import bulk_actions

#: Statuses of a service that is busy, and of a document with a newer version in the index.
BUSY, NEWER = (429, 503), 409
#: Seconds before each further attempt.
PAUSES = (1, 2, 4, 8, 16, 32)

Transport = Callable[[str, bytes], tuple[int, bytes]]


class BulkIndexError(RuntimeError):
    """A bulk request was rejected or reported failed items."""


def http_transport(url: str, body: bytes, timeout: float = 30.0) -> tuple[int, bytes]:
    request = urllib.request.Request(
        url, data=body, method="POST", headers={"Content-Type": "application/x-ndjson"}
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as answer:
        return answer.code, answer.read()


def bulk_body(lines: Iterable[tuple[str, str | None]]) -> bytes:
    """Newline-delimited actions, each followed by its source (deletes have none)."""
    out = []
    for action, document in lines:
        out.append(action)
        if document is not None:
            out.append(document)
    return ("\n".join(out) + "\n").encode("utf-8")


def turned_away(status: int, payload: bytes, sent: int) -> list[int]:
    """Positions of the ``sent`` documents that a busy service did not take; raises if others failed."""
    if status in BUSY:
        return list(range(sent))
    if status >= 300:
        raise BulkIndexError(f"bulk request failed with HTTP {status}: {payload[:500]!r}")
    body = json.loads(payload or b"{}")
    if not body.get("errors"):
        return []
    items = [next(iter(entry.values())) for entry in body.get("items", [])]
    failed = [item for item in items if item.get("error") and item.get("status") not in (*BUSY, NEWER)]
    if failed:
        first = failed[0]
        raise BulkIndexError(
            f"{len(failed)} bulk items failed; first: index={first.get('_index')} "
            f"id={first.get('_id')} error={first.get('error')}"
        )
    return [k for k, item in enumerate(items) if item.get("status") in BUSY]


def send_chunk(chunk: list[tuple[str, str | None]], url: str, transport: Transport, pauses=PAUSES, wait=time.sleep) -> None:
    """Send lines until the service has taken all of them."""
    for pause in (*pauses, None):
        status, payload = transport(url, bulk_body(chunk))
        chunk = [chunk[k] for k in turned_away(status, payload, len(chunk))]
        if not chunk:
            return
        if pause is not None:
            wait(pause)
    raise BulkIndexError(f"the service was busy; {len(chunk)} documents are not indexed")


def send_partition(rows: Iterable, host: str, max_actions: int, transport: Transport, pauses=PAUSES, wait=time.sleep) -> int:
    """Send one partition's (action, document) rows in chunks; return the number sent."""
    url = host.rstrip("/") + "/_bulk"
    lines = ((row["action"], row["document"] if "document" in row else None) for row in rows)
    sent = 0
    while chunk := list(islice(lines, max_actions)):
        send_chunk(chunk, url, transport, pauses, wait)
        sent += len(chunk)
    return sent


class BulkIndexWriter:
    """Write documents (``index_name``, ``doc_id``, ``document``) with the bulk API."""

    def __init__(
        self,
        host: str = settings.ELASTIC_HOST,
        max_actions: int = settings.BULK_MAX_ACTIONS,
        transport: Transport | None = None,
        pauses: tuple[float, ...] = PAUSES,
    ):
        self.host = host
        self.max_actions = max_actions
        self.transport = transport or http_transport
        self.pauses = pauses

    def _send(self, lines: DataFrame) -> None:
        host, max_actions, transport, pauses = self.host, self.max_actions, self.transport, self.pauses
        lines.foreachPartition(lambda rows: send_partition(rows, host, max_actions, transport, pauses))

    def write(self, documents: DataFrame, batch_id: int | None = None) -> None:
        """Index documents; a null document deletes its id, and a ``version`` protects newer ones."""
        lines = bulk_actions(documents).select("action", "document")
        self._send(lines)

    def delete(self, ids: DataFrame, batch_id: int | None = None) -> None:
        """Delete documents by (``index_name``, ``doc_id``)."""
        self.write(ids.select("index_name", "doc_id", F.lit(None).cast("string").alias("document")))
