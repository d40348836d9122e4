"""A table function that matches returned goods to earlier purchases."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.functions import udtf


@udtf(returnType="return_id long, product_id long, purchase_id long, member_id long, qty decimal(22,3)")
class ServeReturns:
    """Serves returns from the oldest purchases that are left, first in, first out.

    Takes the moves of one member and product in order of time, with returns
    before purchases of the same moment: ``receipt_id``, ``product_id``,
    ``member_id``, ``bought`` and ``returned`` quantities. Yields one row per
    purchase a return takes from and one without ``purchase_id`` for what no
    purchase covers. Only purchases that are not used up are kept in memory.
    """

    def __init__(self):
        self.left = deque()

    def eval(self, move: Row) -> Iterator[tuple]:
        wanted = move["returned"]
        while wanted > 0 and self.left:
            purchase, quantity = self.left.popleft()
            taken = min(wanted, quantity)
            wanted -= taken
            if quantity > taken:
                self.left.appendleft((purchase, quantity - taken))
            yield move["receipt_id"], move["product_id"], purchase, move["member_id"], taken
        if wanted > 0:
            yield move["receipt_id"], move["product_id"], None, move["member_id"], wanted
        if move["bought"] > 0:
            self.left.append((move["receipt_id"], move["bought"]))
