"""Writing cells through a wide-column store client (an HBase-style ``put``).

The writer runs in ``foreachPartition``: each task opens one connection through the
client factory the caller supplies, sends its cells in bounded chunks grouped by row,
and always closes the connection. A failed put raises and fails the task, so Spark
retries it; puts replace cells, so a retry is harmless.

The factory is a picklable callable returning an object with
``put(table, row_key, cells)`` where ``cells`` maps ``b"family:qualifier"`` to bytes,
and ``close()`` (the shape of ``happybase.Table.put`` behind a connection). A client
that also has ``put_rows(table, rows)`` (``rows`` maps row keys to such cell maps)
receives each chunk in one call, so it can send it as one batch. With the ``happybase``
package installed, :func:`happybase_factory` builds such a client.
"""

from __future__ import annotations

import importlib.util
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from xml.etree import ElementTree

from pyspark.sql import DataFrame, Row

from tallystream import FAMILY, TABLE

DEFAULT_CHUNK_CELLS = 1000


@dataclass
class StoreWriter:
    """Sends the cells of one partition; usable as ``df.foreachPartition(writer)``."""

    client_factory: Callable[[], object]
    table: str = TABLE
    chunk_cells: int = DEFAULT_CHUNK_CELLS

    def __call__(self, rows: Iterable[Row]) -> None:
        client = None
        try:
            pending: dict[bytes, dict[bytes, bytes]] = {}
            size = 0
            for row in rows:
                if client is None:
                    client = self.client_factory()
                column = f"{row['family']}:{row['qualifier']}".encode("utf-8")
                pending.setdefault(row["row_key"].encode("utf-8"), {})[column] = bytes(row["value"])
                size += 1
                if size >= self.chunk_cells:
                    self._flush(client, pending)
                    pending, size = {}, 0
            if pending:
                self._flush(client, pending)
        finally:
            if client is not None:
                client.close()

    def _flush(self, client, pending: dict[bytes, dict[bytes, bytes]]) -> None:
        if hasattr(client, "put_rows"):
            client.put_rows(self.table, pending)
            return
        for row_key, cells in pending.items():
            client.put(self.table, row_key, cells)


def write_cells_to_store(
    cells: DataFrame,
    client_factory: Callable[[], object],
    table: str = TABLE,
    chunk_cells: int = DEFAULT_CHUNK_CELLS,
) -> None:
    """Put every cell of ``cells`` (``row_key, family, qualifier, value``) into ``table``."""
    writer = StoreWriter(client_factory, table, chunk_cells)
    cells.select("row_key", "family", "qualifier", "value").foreachPartition(writer)


class _HappyBaseClient:
    def __init__(self, host: str, port: int):
        import happybase

        self._conn = happybase.Connection(host=host, port=port)

    def put(self, table: str, row_key: bytes, cells: dict[bytes, bytes]) -> None:
        self._conn.table(table).put(row_key, cells)

    def put_rows(self, table: str, rows: dict[bytes, dict[bytes, bytes]]) -> None:
        with self._conn.table(table).batch() as batch:
            for row_key, cells in rows.items():
                batch.put(row_key, cells)

    def close(self) -> None:
        self._conn.close()


def read_site_file(path: str) -> dict[str, str]:
    """The properties of a store's XML site file."""
    properties = ElementTree.parse(path).getroot().iter("property")
    return {p.findtext("name", ""): p.findtext("value", "") for p in properties}


def thrift_store(site_file: str | None = None) -> Callable[[DataFrame], None]:
    """Puts cells through the HBase Thrift server that a site file names.

    Read are ``hbase.regionserver.thrift.ipaddress`` and ``hbase.regionserver.thrift.port``;
    without a file, the server is on this machine.
    """
    site = read_site_file(site_file) if site_file else {}
    factory = happybase_factory(
        site.get("hbase.regionserver.thrift.ipaddress", "localhost"),
        int(site.get("hbase.regionserver.thrift.port", 9090)),
    )
    return partial(write_cells_to_store, client_factory=factory)


def happybase_factory(host: str, port: int = 9090) -> Callable[[], object]:
    """A client factory for an HBase Thrift server through ``happybase``.

    Raises ``ImportError`` when the package is not installed.
    """
    if importlib.util.find_spec("happybase") is None:
        raise ImportError("the happybase package is not installed")

    def factory():
        return _HappyBaseClient(host, port)

    return factory


__all__ = [
    "FAMILY",
    "StoreWriter",
    "happybase_factory",
    "read_site_file",
    "thrift_store",
    "write_cells_to_store",
]
