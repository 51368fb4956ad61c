"""Token automata for matching SPDX-style templates with optional and variable regions.

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region and can be nested.
- ``<<var;name="holder";words="1-20">>`` matches any 1 to 20 words.
- ``<<var;name="verb";match="licensed|made available">>`` matches one of the listed alternatives.

All other words must match exactly and in order. Case and punctuation are ignored.
"""

import re
from collections import defaultdict

import numpy as np

# Labels for wildcard and epsilon transitions, followed by the out-of-vocabulary and end-of-text token IDs.
ANY, SKIP = -1, -2
OTHER, BOUNDARY = -3, -4

_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_FIELD_PATTERN = re.compile(r'(\w+)="([^"]*)"')
_START_BATCH_SIZE = 1 << 14


class TokenAutomaton:
    """An NFA whose edges all lead to higher-numbered states. State 0 is the start state and the last is accepting.

    ``vocabulary`` maps words to token IDs and can be shared between automata.
    """

    def __init__(self, template: str, vocabulary: dict[str, int]):
        self.edges: list[list[tuple[int, int]]] = [[]]
        optional_starts = []
        for index, segment in enumerate(_TAG_PATTERN.split(template)):
            if index % 2 == 0:
                self._append(_encode_tokens(segment, vocabulary))
            elif segment == "beginOptional":
                optional_starts.append(self._last)
            elif segment == "endOptional" and optional_starts:
                self._join([optional_starts.pop(), self._last])
            elif segment.startswith("var;"):
                self._append_variable(dict(_FIELD_PATTERN.findall(segment)), vocabulary)
            else:
                raise ValueError(f"unexpected tag <<{segment}>>")
        if optional_starts:
            raise ValueError("an optional region is not closed")
        self._first_labels = self._labels_after_start()

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the longest matches. ``tokens`` must end with ``BOUNDARY``."""
        first_labels = self._first_labels
        starts = np.flatnonzero(
            tokens != BOUNDARY
            if ANY in first_labels
            else np.isin(tokens, first_labels, kind="sort")
        )
        matches = [
            self._run(tokens, batch)
            for batch in np.array_split(starts, len(starts) // _START_BATCH_SIZE + 1)
        ]
        starts, ends = np.divmod(np.concatenate(matches), len(tokens))
        longest_per_start = np.flatnonzero(np.diff(starts, append=-1))
        earliest_per_end = longest_per_start[
            np.unique(ends[longest_per_start], return_index=True)[1]
        ]
        return starts[earliest_per_end], ends[earliest_per_end]

    def _run(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Simulate the NFA for all starts at once. Candidate matches are encoded as start * len(tokens) + position."""
        pending_by_state = defaultdict(list, {0: [starts * len(tokens) + starts]})
        while pending_by_state:
            state = min(pending_by_state)
            batches = pending_by_state.pop(state)
            candidates = (
                batches[0] if len(batches) == 1 else np.unique(np.concatenate(batches))
            )
            if state == self._last:
                return candidates
            next_tokens = tokens[candidates % len(tokens)]
            for label, target in self.edges[state]:
                match_mask = (
                    next_tokens != BOUNDARY if label == ANY else next_tokens == label
                )
                if len(
                    advanced := (
                        candidates if label == SKIP else candidates[match_mask] + 1
                    )
                ):
                    pending_by_state[target].append(advanced)
        return starts[:0]

    @property
    def _last(self) -> int:
        return len(self.edges) - 1

    def _join(self, states: list[int], label: int = SKIP) -> None:
        """Add a new state with a ``label`` transition from each of ``states``."""
        self.edges.append([])
        for state in states:
            self.edges[state].append((label, self._last))

    def _append(self, labels: list[int]) -> None:
        for label in labels:
            self._join([self._last], label)

    def _append_variable(
        self, fields: dict[str, str], vocabulary: dict[str, int]
    ) -> None:
        entry_state, exit_states = self._last, []
        if "match" in fields:
            for alternative in fields["match"].split("|"):
                self._join([entry_state])
                self._append(_encode_tokens(alternative, vocabulary))
                exit_states.append(self._last)
        elif re.fullmatch(r"\d+-\d+", fields.get("words", "")):
            min_words, max_words = map(int, fields["words"].split("-"))
            self._append([ANY] * max_words)
            exit_states = list(range(entry_state + min_words, self._last + 1))
        if not exit_states:
            raise ValueError(
                f"the region {fields.get('name')} needs wordings to match or a range of words"
            )
        self._join(exit_states)

    def _labels_after_start(self) -> list[int]:
        epsilon_closure = {0}
        for state, edges in enumerate(self.edges):
            epsilon_closure |= {
                target
                for label, target in edges
                if label == SKIP and state in epsilon_closure
            }
        if self._last in epsilon_closure:
            raise ValueError("a template needs mandatory wording")
        return sorted(
            {label for state in epsilon_closure for label, _ in self.edges[state]}
            - {SKIP}
        )


def _encode_tokens(text: str, vocabulary: dict[str, int]) -> list[int]:
    return [
        vocabulary.setdefault(word.decode(), len(vocabulary))
        for word in _WORD_PATTERN.findall(text.encode().lower())
    ]
