"""Detect duplicate hashes across corpus blocks using a multi-hop shuffle with bounded fan-out.

Equal entries map to the same bucket. Each block packs its entries into a few request rows
(*parcels*) and gets a response for each, with a one-byte duplicate flag per entry. With one request
per bucket, the row count would grow quadratically with the corpus. Instead, each sender has a
bounded number of receivers, selected by the next digit of the bucket id. An intermediate receiver
(a *relay*) merges the requests of several senders, deduplicates the entries and repartitions them by
the following digit. Each receiver handles about four blocks' worth of entries at any corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabledger.llm.words import to_binary_array, flatten, duplicate_mask

REQUEST_SCHEMA = (
    "sender long, receiver long, entry_bytes long, entries binary, routes binary"
)
RESPONSE_SCHEMA = "sender long, receiver long, repeated binary"

_BLOCKS_PER_RECEIVER = 4


def _unpack_entries(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all entries as a flat array, along with each request's offset into it."""
    data, offsets = flatten(parcels["entries"].combine_chunks())
    entries = data.view(f"u{parcels['entry_bytes'][0]}")
    return entries, offsets // entries.itemsize


def _build_responses(
    parcels: pa.Table, is_duplicate: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    flags = to_binary_array(is_duplicate.view(np.uint8), offsets).cast(pa.binary())
    return parcels.select(["sender", "receiver"]).append_column("repeated", flags)


def _flag_duplicate_entries(parcels: pa.Table) -> pa.Table:
    entries, offsets = _unpack_entries(parcels)
    return _build_responses(parcels, duplicate_mask(entries), offsets)


def unpack_responses(responses: pa.Table) -> np.ndarray:
    """Return the duplicate flags for one sender's entries, in the order they were packed."""
    return flatten(responses.sort_by("receiver")["repeated"].combine_chunks())[0].view(
        bool
    )


@dataclass(frozen=True)
class BucketRouter:
    """Routes entries to buckets whose ids have ``hops`` digits in base ``fan_out``."""

    fan_out: int
    hops: int

    @classmethod
    def among(cls, num_blocks: int, max_fan_out: int) -> BucketRouter:
        """Create a router for ``num_blocks`` blocks, minimizing hops first and then fan-out."""
        num_buckets = -(-num_blocks // _BLOCKS_PER_RECEIVER)
        hops = next(
            hops for hops in count(1) if max(max_fan_out, 2) ** hops >= num_buckets
        )
        return cls(next(base for base in count(1) if base**hops >= num_buckets), hops)

    @property
    def buckets(self) -> int:
        return self.fan_out**self.hops

    def _span(self, hop: int) -> int:
        """Return the number of buckets reachable from one receiver at this hop."""
        return self.fan_out ** (self.hops - hop - 1)

    def pack(
        self, sender: int, routes: np.ndarray, entries: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build a sender's requests. ``routes`` are the remaining bucket digits, sorted ascending."""
        span = self._span(hop)
        digits, next_routes = np.divmod(routes.astype(np.int64), span)
        starts = np.flatnonzero(np.diff(digits, prepend=-1))
        offsets = np.append(starts, len(entries))
        group, prefix = divmod(sender, self.fan_out**hop)
        group //= self.fan_out * (1 if hop else _BLOCKS_PER_RECEIVER)
        next_routes = next_routes.astype(np.min_scalar_type(span - 1))
        return pa.table(
            {
                "sender": np.full(len(starts), sender, np.int64),
                "receiver": (group * self.fan_out**hop + prefix) * self.fan_out
                + digits[starts],
                "entry_bytes": np.full(len(starts), entries.itemsize, np.int64),
                "entries": to_binary_array(entries, offsets * entries.itemsize).cast(
                    pa.binary()
                ),
                "routes": to_binary_array(
                    next_routes, offsets * next_routes.itemsize * (span > 1)
                ).cast(pa.binary()),
            }
        )

    def _merge(
        self, hop: int, parcels: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate a relay's (route, entry) pairs; return routes, entries and inverse indices."""
        entries, _ = _unpack_entries(parcels)
        routes = flatten(parcels["routes"].combine_chunks())[0]
        routes = routes.view(np.min_scalar_type(self._span(hop) - 1))
        order = np.argsort(entries)
        order = order[np.argsort(routes[order], kind="stable")]
        routes, entries = routes[order], entries[order]
        is_first = np.append(
            True, (routes[1:] != routes[:-1]) | (entries[1:] != entries[:-1])
        )
        inverse = np.empty_like(order)
        inverse[order] = np.cumsum(is_first) - 1
        return routes[is_first], entries[is_first], inverse

    def answer(
        self, parcels: DataFrame, num_partitions: int, hop: int = 0
    ) -> DataFrame:
        """Return one response per request, partitioned by sender."""

        def forward_requests(requests: pa.Table) -> pa.Table:
            routes, entries, _ = self._merge(hop, requests)
            return self.pack(requests["receiver"][0].as_py(), routes, entries, hop + 1)

        def propagate_responses(
            requests: pa.Table, next_hop_responses: pa.Table
        ) -> pa.Table:
            _, _, inverse = self._merge(hop, requests)
            is_duplicate = unpack_responses(next_hop_responses) | (
                np.bincount(inverse) > 1
            )
            return _build_responses(
                requests, is_duplicate[inverse], _unpack_entries(requests)[1]
            )

        by_receiver = parcels.repartition(num_partitions, "receiver").groupBy(
            "receiver"
        )
        if hop + 1 == self.hops:
            responses = by_receiver.applyInArrow(
                _flag_duplicate_entries, RESPONSE_SCHEMA
            )
        else:
            forwarded = by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA)
            cogrouped = by_receiver.cogroup(
                self.answer(forwarded, num_partitions, hop + 1).groupBy("sender")
            )
            responses = cogrouped.applyInArrow(propagate_responses, RESPONSE_SCHEMA)
        return responses.repartition(num_partitions, "sender")
