"""State machines for byte-level BPE: a transducer from bytes to token ids, and an incremental UTF-8 decoder."""

import math
from collections.abc import Mapping
from itertools import pairwise

NEVER = math.inf
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
# Sequences of ids are packed as little-endian integers of this size.
ID_BYTES = 4

# A candidate tokenization of the bytes that are still ambiguous: (pending packed ids, prefix of the next token).
TokenCandidate = tuple[bytes, bytes]


class MergeRules:
    """BPE merge rules derived from a rank table, compiled to check which tokens can be adjacent."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(byte not in ranks for byte in SINGLE_BYTES):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = ranks
        # The subtokens along each edge of a token's merge tree, with the rank of the merge that consumes them.
        self._left_edges = {byte: ((byte, NEVER),) for byte in SINGLE_BYTES}
        self._right_edges = dict(self._left_edges)
        self._partners: dict[bytes, dict[bytes, int]] = {}
        for token in sorted(ranks, key=ranks.get):
            parts = [SINGLE_BYTES[byte] for byte in token]
            while (
                len(parts) > 2
                and min(
                    pair_ranks := [ranks.get(a + b, NEVER) for a, b in pairwise(parts)]
                )
                < NEVER
            ):
                i = pair_ranks.index(min(pair_ranks))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2:
                self._add_rule(*parts)

    def _add_rule(self, left: bytes, right: bytes) -> None:
        token = left + right
        rank = self._partners.setdefault(left, {})[right] = self.ranks[token]
        for edges, subtoken in ((self._left_edges, left), (self._right_edges, right)):
            if subtoken not in edges:
                raise ValueError(
                    f"These ranks are no merge order: {token!r} comes before its half {subtoken!r}."
                )
            edges[token] = ((token, NEVER), (subtoken, rank), *edges[subtoken][1:])

    def can_follow(self, prev_token: bytes | None, token: bytes) -> bool:
        """Return whether BPE can produce ``token`` directly after ``prev_token``, or at the start if that is None.

        A pair is invalid if a rule merges subtokens across the boundary before either is merged within its own token.
        """
        if token not in self._left_edges:
            return False
        for left, left_merge_rank in self._right_edges.get(prev_token, ()):
            if pair_ranks := self._partners.get(left):
                for right, right_merge_rank in self._left_edges[token]:
                    # Merges of equal rank are applied left to right.
                    if (
                        right in pair_ranks
                        and left_merge_rank > pair_ranks[right] <= right_merge_rank
                    ):
                        return False
        return True


class MergeTransducer:
    """A deterministic transducer that reads a pre-tokenized piece byte by byte and emits its BPE tokens.

    A token sequence is a valid BPE encoding if and only if each token can follow the previous one, so candidate
    token boundaries can be validated pairwise. Each state is the set of candidate tokenizations that are still
    viable, and each arc emits their common prefix. An invalid candidate is eliminated within a number of bytes that
    depends only on the vocabulary, which bounds the lookahead.

    States and arcs are built lazily and cached. The cache is reset when it would exceed ``max_arcs``, which bounds
    memory use without affecting the output.
    """

    def __init__(self, merges: MergeRules, max_arcs: int = 300_000):
        self._can_follow = merges.can_follow
        self._most_arcs = max_arcs
        self._ids = {
            token: rank.to_bytes(ID_BYTES, "little")
            for token, rank in merges.ranks.items()
        }
        self._tokens = {packed: token for token, packed in self._ids.items()}
        prefixes = (token[: i + 1] for token in self._ids for i in range(len(token)))
        self._starts = {prefix: prefix for prefix in prefixes}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return the packed token ids for one piece. A piece found in the vocabulary is encoded as a single token."""
        if piece in self._ids:
            return self._ids[piece]
        state, output = 0, []
        for byte in piece:
            emitted, state = self._arcs[byte].get(state) or self._add_arc(state, byte)
            output.append(emitted)
        return b"".join(output) + self._endings[state]

    def _forget(self) -> None:
        """Reset the cache to just the initial state. A state's id indexes its candidates and its final output."""
        self._guesses: list[tuple[TokenCandidate, ...]] = [()]
        self._endings = [b""]
        self._numbers: dict[tuple[TokenCandidate, ...], int] = {}
        # Transition table: byte -> state -> (emitted ids, next state).
        self._arcs: list[dict[int, tuple[bytes, int]]] = [{} for _ in SINGLE_BYTES]
        self._arcs_left = self._most_arcs

    def _add_arc(self, state: int, byte: int) -> tuple[bytes, int]:
        """Build a transition by extending each candidate with ``byte`` and adding one that starts a new token."""
        next_byte, common_ids, candidates = SINGLE_BYTES[byte], self._endings[state], []
        for pending_ids, prefix in self._guesses[state]:
            if extended_prefix := self._starts.get(prefix + next_byte):
                candidates.append((pending_ids, extended_prefix))
                while not pending_ids.startswith(common_ids):
                    common_ids = common_ids[:-ID_BYTES]
        candidates.append((self._endings[state], next_byte))
        remaining = tuple(
            [
                (pending_ids[len(common_ids) :], prefix)
                for pending_ids, prefix in candidates
            ]
            if common_ids
            else candidates
        )
        if not self._arcs_left:
            self._forget()
            return common_ids, self._add_state(remaining)
        self._arcs_left -= 1
        arc = self._arcs[byte][state] = common_ids, self._numbers.get(
            remaining
        ) or self._add_state(remaining)
        return arc

    def _add_state(self, candidates: tuple[TokenCandidate, ...]) -> int:
        """Register a state and return its id. If a token ends in this state, exactly one candidate is valid."""
        pending_ids, last_token = next(
            candidate for candidate in candidates if self._can_end(*candidate)
        )
        self._numbers[candidates] = len(self._guesses)
        self._guesses.append(candidates)
        self._endings.append(pending_ids + self._ids[last_token])
        return len(self._guesses) - 1

    def _can_end(self, pending_ids: bytes, last_token: bytes) -> bool:
        return self._can_follow(self._tokens.get(pending_ids[-ID_BYTES:]), last_token)


class IncrementalUtf8Decoder:
    """Decodes UTF-8 in chunks, buffering any incomplete trailing character until the next chunk.

    The output matches decoding all bytes at once, regardless of chunk boundaries. Malformed sequences become U+FFFD.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk and return the characters it completes."""
        data = self._unfinished + chunk
        num_pending = num_missing = 0
        # A lead byte resets the state and a character has at most four bytes, so only the last three need checking.
        for byte in data[-3:]:
            if num_missing and 0x80 <= byte <= 0xBF:
                num_pending = num_pending + 1
                num_missing = num_missing - 1
            else:
                num_pending = 1
                num_missing = (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0)
        end = len(data) - num_pending if num_missing else len(data)
        self._unfinished = data[end:]
        return data[:end].decode(errors="replace")

    def finish(self) -> str:
        """Flush any incomplete trailing character as U+FFFD and reset the decoder for reuse."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
