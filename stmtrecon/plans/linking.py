"""Stamp each order with the statement line carrying its booking code.

Codes match ignoring case and supplier.  An order matched by several lines
gets no line; a strict run refuses to write when any order is in that case,
as a merge that updates each target row at most once would fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stmtrecon.operators.codes import link_orders_to_lines
from stmtrecon.sources.workspace import Workspace, checkpointed

LINKED_ORDERS = "linked_orders"
ORDER_LINKS = "order_links"


class AmbiguousLink(RuntimeError):
    """Some order's code is carried by more than one line."""


def run_link_orders(workspace: Workspace, strict: bool = False) -> tuple[str, DataFrame]:
    """Publish the orders with a ``hotel_statement_id`` column, and the links alone.

    With ``strict`` the check runs first and nothing is written when an
    order matches several lines.
    """
    tables = workspace.current()
    orders = tables.orders()
    links = checkpointed(link_orders_to_lines(orders, tables.lines_with_copies()))
    if strict and links.filter(F.col("lines") > 1).limit(1).count():
        raise AmbiguousLink("an order's booking code is carried by several lines")
    stamped = orders.join(links.select("id", "hotel_statement_id"), "id", "left")
    version = workspace.publish({LINKED_ORDERS: stamped, ORDER_LINKS: links})
    return version, workspace.spark.read.parquet(f"{version}/{LINKED_ORDERS}")
