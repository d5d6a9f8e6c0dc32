"""Search for words that differ by one letter, with an FM-index over a delimited word list.

The words stand one after another in a text, each closed by a mark of its own. The
index keeps the letter before every suffix of that text, in the order of the suffixes.
All places where a string occurs are then one interval of ranks, and adding a letter
to the string takes one look-up for each end of the interval, whatever its width.

The index is read from the first letter of a word on. To read from the last letter,
give it the words reversed: both ways together make the index bidirectional.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MARK = 0


def _numbers(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words as code points, and the length of each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return letters, np.fromiter(map(len, words), np.int64, len(words))


def _suffix_order(text: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order; marks come first, each before the next one."""
    rank = text + len(marks)
    rank[marks] = np.arange(len(marks))
    step = 1
    while True:
        ahead = np.zeros_like(rank)
        ahead[:-step] = rank[step:]
        order = np.lexsort((ahead, rank))
        new = (np.diff(rank[order]) != 0) | (np.diff(ahead[order]) != 0)
        rank[order] = np.concatenate([[0], np.cumsum(new)])
        # The marks differ from each other, so in the end all suffixes do.
        if rank[order[-1]] == len(rank) - 1:
            return order
        step = min(2 * step, len(text) - 1)


@dataclass
class WordIndex:
    """Letters are numbered from 1. ``before`` is the letter before each suffix, ``longer`` the rank with it added."""

    letters: np.ndarray
    before: np.ndarray
    keys: np.ndarray
    longer: np.ndarray
    word_at: np.ndarray
    n_words: int

    @classmethod
    def build(cls, words: list[str]) -> WordIndex:
        """The index of a list of one or more words, none of them empty."""
        points, lengths = _numbers([w[::-1] for w in words])
        letters, numbers = np.unique(points, return_inverse=True)
        marks = np.cumsum(lengths + 1) - 1
        text = np.full(len(points) + len(words), MARK, np.int64)
        is_letter = np.ones(len(text), bool)
        is_letter[marks] = False
        text[is_letter] = numbers + 1
        order = _suffix_order(text, marks)
        before = text[order - 1]
        # In order of letter and rank: the place of (letter, rank) here is the rank of the longer string.
        by_letter = np.argsort(before, kind="stable")
        keys = before[by_letter] * (len(text) + 1) + by_letter
        longer = np.empty_like(order)
        longer[by_letter] = np.arange(len(text))
        word_at = np.repeat(np.arange(len(words)), lengths + 1)[order]
        return cls(letters, before, keys, longer, word_at, len(words))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All letters of ``words`` as numbers of this index, each word's start and length; -1 for other letters."""
        points, lengths = _numbers(words)
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        numbers = np.where(self.letters[at] == points, at + 1, -1)
        # One more number, so that the place after the last letter can be read too.
        return np.append(numbers, -1), np.cumsum(lengths) - lengths, lengths

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the strings made longer by ``letter``."""
        base = letter * (len(self.before) + 1)
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def one_edit_away(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and an indexed word that differ by one letter added, taken out or replaced.

        The first ``exact`` letters of a query must match as they are. A pair is
        found once: of equal letters in a row, only the last is added or taken out.
        """
        text, start, length = self.encode(words)
        whole = (np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), self.n_words))
        none = tuple(np.zeros(0, np.int64) for _ in range(3))
        edited, found = none, []
        for at in range(int(length.max(initial=0)) + 1):
            query, low, high = whole
            last, own = at == length[query], text[start[query] + at]
            here, ahead = [edited], []
            open_ = at >= exact[query]
            # Taken out of the query.
            out = open_ & ~last & ((at + 1 == length[query]) | (own != text[np.minimum(start[query] + at + 1, len(text) - 1)]))
            ahead.append((query[out], low[out], high[out]))
            place, letter, low, high = self._branches(low, high, np.flatnonzero(open_))
            other = last[place] | (own[place] != letter)
            place, low, high = place[other], low[other], high[other]
            here.append((query[place], low, high))
            replaced = ~last[place]
            ahead.append((query[place[replaced]], low[replaced], high[replaced]))
            query, low, high = (np.concatenate(x) for x in zip(*here, strict=True))
            done = at == length[query]
            found.append(self._closed(query[done], low[done], high[done]))
            ahead.append(self._next(text, start, at, query[~done], low[~done], high[~done]))
            edited = tuple(np.concatenate(x) for x in zip(*ahead, strict=True))
            going = ~last
            whole = self._next(text, start, at, *(x[going] for x in whole))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _branches(self, low, high, places) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All one-letter extensions of the intervals at ``places``: place, letter and new interval.

        Letters are tried one by one in wide intervals; narrow ones are taken apart rank by rank.
        """
        width = (high - low)[places]
        wide = places[width > len(self.letters)]
        places, width = places[width <= len(self.letters)], width[width <= len(self.letters)]
        place = np.repeat(places, width)
        rank = np.arange(width.sum()) + np.repeat(low[places] - (np.cumsum(width) - width), width)
        place, rank = place[self.before[rank] != MARK], rank[self.before[rank] != MARK]
        parts = [(place, self.before[rank], self.longer[rank], self.longer[rank] + 1)]
        for letter in range(1, len(self.letters) + 1):
            a, b = self.extend(np.int64(letter), low[wide], high[wide])
            some = a < b
            parts.append((wide[some], np.full(some.sum(), letter), a[some], b[some]))
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def _next(self, text, start, at, query, low, high) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        letter = text[start[query] + at]
        known = letter > 0
        query = query[known]
        low, high = self.extend(letter[known], low[known], high[known])
        some = low < high
        return query[some], low[some], high[some]

    def _closed(self, query, low, high) -> tuple[np.ndarray, np.ndarray]:
        """The whole words among the strings of each interval."""
        ends = self.extend(np.int64(MARK), low, high)
        width = ends[1] - ends[0]
        first = np.repeat(ends[0] - (np.cumsum(width) - width), width)
        ranks = self.keys[first + np.arange(width.sum())]  # the letter is 0 here, so a key is a rank
        return np.repeat(query, width), self.word_at[ranks]
