"""Using every message of a topic once, with one bit of state per message.

A topic numbers the messages of a partition one after the other, so those seen
so far fit into bitmaps: the stream's state holds one row per block of offsets
instead of one per message, some hundred times less.  Nothing expires, so a copy is
dropped however late it comes, and a new message is kept however late it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbend.session import ship_package

#: Offsets per state row, a power of two: a bitmap of one kilobyte.
BLOCK = 8192


def unseen(seen: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of ``places`` are met for the first time; their bits in ``seen`` are set."""
    first = np.zeros(len(places), dtype=bool)
    first[np.unique(places, return_index=True)[1]] = True
    first &= (seen[places >> 3] >> (places & 7)) & 1 == 0
    np.bitwise_or.at(seen, places[first] >> 3, (1 << (places[first] & 7)).astype(np.uint8))
    return first


def _new_messages(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros(BLOCK // 8, np.uint8)
    for messages in batches:
        yield messages[unseen(seen, messages["offset"].to_numpy() % BLOCK)].drop(columns="block")
    state.update((seen.tobytes(),))


def use_once(messages: DataFrame) -> DataFrame:
    """Drop every copy of a message (same ``partition`` and ``offset``) from a stream in append mode."""
    ship_package(messages.sparkSession)
    blocks = messages.withColumn("block", F.shiftright("offset", BLOCK.bit_length() - 1)).groupBy("partition", "block")
    return blocks.applyInPandasWithState(_new_messages, messages.schema, "seen binary", "append",
                                         GroupStateTimeout.NoTimeout)
