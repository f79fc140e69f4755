"""Word probabilities of texts under a hierarchical Pitman-Yor model.

Every context, that is every word of the training texts, is a restaurant: the words that follow
it are its customers, and each table serves one word.  A new table of a context asks the
restaurant above, which all contexts share, for its word; that one asks for any word alike.
Seatings are drawn anew by Gibbs sweeps and averaged.

All pairs of a context and a word are counted and dealt to places.  What places hold and send are
packed arrays in rows of ``PARCEL``, a few bytes for each pair.  A sweep draws the tables of the pairs
at each place and sends their sums by context and by word to desks, which add them up and answer those
who asked.  A pair seen once has one table however it is drawn, so only pairs seen more often are seated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import in_fold, map_arrow, utf8
from stratus.session import scratch_path, write_and_read
from stratus.sources.tables import load

SWEEPS, BURN_IN = 6, 2
STRENGTH = 10.0
#: Most pairs whose probabilities travel to every task; those of all others are joined.
CARRIED_PAIRS = 500_000
#: Most words with a short number, the most frequent ones; all others have their hash as number.
SHORT_NUMBERS = 1_000_000
#: Pairs of so many of the most frequent contexts are spread over all places.
SPREAD_CONTEXTS = 4096
#: Words, and pairs given by themselves, for each place.
PLACE_WORDS = 2_000_000
#: Bytes of text that a task takes apart at once.
TEXT_BYTES = 8 << 20
#: Arrays for a place, a desk or a block of texts, from a ``sender`` of these.
PARCEL = "place long, kind string, sender long, parts array<binary>"
PARCEL_TYPES = {"place": pa.int64(), "kind": pa.string(), "sender": pa.int64(), "parts": pa.list_(pa.binary())}

Parcel = tuple[int, str, int, list[bytes]]


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers byte by byte; of integers that never fall, their steps."""
    steps = values.dtype == np.int64 and bool((values[1:] >= values[:-1]).all())
    planes = np.ascontiguousarray((np.diff(values, prepend=0) if steps else values).view(np.uint8).reshape(-1, 8).T)
    return bytes([steps]) + len(values).to_bytes(7, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    size = int.from_bytes(packed[1:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=8 * size, codec="zstd"), np.uint8)
    values = np.ascontiguousarray(planes.reshape(8, size).T).view(kind).ravel()
    return np.cumsum(values) if packed[0] else values


def _batch(parcels: list[Parcel]) -> pa.RecordBatch:
    columns = zip(*parcels) if parcels else [[]] * len(PARCEL_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(columns, PARCEL_TYPES.values())],
                                      list(PARCEL_TYPES))


def _of_kind(table: pa.Table, kind: str) -> list[Parcel]:
    """Parcels of a kind by sender, so that their order of arrival does not matter."""
    found = table.filter(pc.equal(table["kind"], kind)).sort_by("sender")
    return list(zip(*(found[name].to_pylist() for name in PARCEL_TYPES)))


def _joined(parcels: list[Parcel]) -> list[np.ndarray]:
    """The arrays of all parcels, one after the other."""
    return [np.concatenate([unpack(part) for part in parts]) for parts in zip(*(parcel[3] for parcel in parcels))]


def _at_places(df: DataFrame, work: Callable[[int, pa.Table], Iterator[Parcel]]) -> DataFrame:
    """Do ``work`` on all parcels of each place or desk."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_batch(list(work(key[0].as_py(), table)))])

    return df.groupBy("place").applyInArrow(run, PARCEL)


def _deal(to: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Cut columns up by where each of their rows goes, in unchanged order."""
    order = np.argsort(to, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
        if len(at):
            yield int(to[at[0]]), [pack(column[at]) for column in columns]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    return ((numbers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).view(np.int64)


def _place(contexts: np.ndarray, words: np.ndarray, places: int) -> np.ndarray:
    """Where pairs are held: those of a context together, unless it is among the most frequent ones."""
    return (_mixed(contexts) + _mixed(words) * ((contexts >= 0) & (contexts < SPREAD_CONTEXTS))) % places


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose last column, the texts, has a bounded size."""
    part = np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def hashed(names: pa.StringArray) -> np.ndarray:
    """64-bit hashes of strings: sums of a random number for each byte at its position."""
    _, offsets, letters = names.buffers()
    ends = np.frombuffer(offsets, np.int32)[names.offset:names.offset + len(names) + 1].astype(np.int64)
    values = np.frombuffer(letters or b"", np.uint8)[ends[0]:ends[-1]].astype(np.uint64)
    ends -= ends[0]
    values += (np.arange(1, len(values) + 1) - np.repeat(ends[:-1], np.diff(ends))).view(np.uint64) << np.uint64(8)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15)):
        values *= np.uint64(factor)
        values ^= values >> np.uint64(shift)
    sums = np.append(np.uint64(0), np.cumsum(values))
    return sums[ends[1:]] - sums[ends[:-1]]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different tokens, where each token's is among them, and the number of tokens of each text.

    Tokens are the words of a text in UTF-8 with A-Z in lower case, then an empty one that ends it.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words = split.flatten().dictionary_encode()
    names, found = words.dictionary, words.indices.to_numpy()
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.index(names, "").as_py()
    if blank >= 0:  # blanks at either end of a text leave empty words
        filled = found != blank
        sizes = np.bincount(np.repeat(np.arange(len(texts)), sizes)[filled], minlength=len(texts))
        found = found[filled]
    tokens = np.full(len(found) + len(texts), len(names), np.int64)
    ends = np.cumsum(sizes + 1) - 1
    within = np.ones(len(tokens), bool)
    within[ends] = False
    tokens[within] = found
    return np.append(hashed(names), np.uint64(0)), tokens, sizes + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of (teaches, text) rows; those of texts that do not teach are counted together, as null."""
    for batch in batches:
        for part in _cut(batch):
            hashes, found, sizes = tokens(part.column(1))
            teaches = np.repeat(part.column(0).to_numpy(zero_copy_only=False), sizes)
            counts = np.bincount(found[teaches], minlength=len(hashes))
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(hashes[seen], np.uint64(0)).view(np.int64), mask=np.arange(len(seen) + 1) == len(seen)),
                 pa.array(np.append(counts[seen], (~teaches).sum()))], ["word", "n"])


def _pairs(texts: pa.Array, short: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the different tokens, a key of each token's pair, and the number of tokens of each text.

    ``short`` are sorted hashes of words with a short number, which ``order`` has.  A key has the places
    of context and word among the numbers, which ascend.
    """
    hashes, found, sizes = tokens(texts)
    numbers = (hashes >> np.uint64(2) | np.uint64(1 << 62)).view(np.int64)
    if len(short):
        at = np.minimum(np.searchsorted(short, hashes), len(short) - 1)
        numbers = np.where(short[at] == hashes, order[at], numbers)
    numbers, place = np.unique(numbers, return_inverse=True)
    words = place[found]
    return numbers, np.roll(words, 1) << 32 | words, sizes  # what comes before a text is the end of another


def _count_pairs(short: np.ndarray, order: np.ndarray, places: int) -> Callable:
    """Count the pairs of (teaches, text) rows; pairs of texts that do not teach count 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _cut(batch):
                numbers, keys, sizes = _pairs(part.column(1), short, order)
                teaches = np.repeat(part.column(0).to_numpy(zero_copy_only=False), sizes)
                for taught in (True, False):
                    found, counts = np.unique(keys[teaches == taught], return_counts=True)
                    yield _batch(_counted(numbers[found >> 32], numbers[found & 0xFFFFFFFF], counts * taught, places))

    return run


def _counted(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, places: int) -> list[Parcel]:
    return [(place, "pairs", 0, parts) for place, parts in _deal(_place(contexts, words, places), contexts, words, counts)]


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables at which customers of the same word come to sit, drawn as in the restaurant process.

    ``opening`` is the weight of a new table: strength plus discounted tables of the restaurant,
    times the probability of the word above.  Customers come one by one at first and then in
    groups of a sixteenth of those seated, which share one chance.
    """
    tables = np.ones(len(customers), np.int64)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left):
        group = np.minimum(max(1, seated // 16), customers[left] - seated)
        chance = opening[left] / (opening[left] + seated - discount * tables[left])
        tables[left] += draw.binomial(group, chance)
        seated += max(1, seated // 16)
        left = left[customers[left] > seated]
    return tables


def _mean_tables(customers: np.ndarray, opening: float, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Mean of 64 draws of ``draw_tables`` for words that all open tables alike.

    Those with fewer customers are stops on the way to the most, so that each draw serves them all."""
    mean, tables, seated = np.ones(len(customers)), np.ones(64, np.int64), 1
    while seated < customers.max(initial=0):
        group = max(1, seated // 16)
        chance = opening / (opening + seated - discount * tables)
        here = (customers > seated) & (customers <= seated + group)
        mean[here] = (tables + draw.binomial(customers[here, None] - seated, chance)).mean(axis=1)
        tables = tables + draw.binomial(group, chance)
        seated += group
    return mean


def _discount(once: int, twice: int) -> float:
    """Discount suggested by how many counts are one and two."""
    return float(np.clip(once / max(1, once + 2 * twice), 0.05, 0.95))


def shared_probabilities(counts: np.ndarray, words: np.ndarray, seed: int = 2) -> tuple[np.ndarray, float]:
    """Probability of a word in the restaurant that all contexts share, by its count, and of an unseen one.

    ``words[k]`` words have count ``counts[k]``.  New tables serve every known word and one unknown
    word alike.  Tables are averaged over draws.
    """
    draw = np.random.default_rng(seed)
    known, total = words.sum(), (counts * words).sum()
    discount = _discount(*(words[counts == k].sum() for k in (1, 2)))
    tables = np.ones(len(counts))
    for _ in range(SWEEPS):
        tables = _mean_tables(counts, (STRENGTH + discount * (tables * words).sum()) / (known + 1), discount, draw)
    unseen = (STRENGTH + discount * (tables * words).sum()) / (known + 1)
    return (counts - discount * tables + unseen) / (STRENGTH + total), float(unseen / (STRENGTH + total))


def _tally(place: int, kind: str, counts: np.ndarray) -> Parcel:
    """How often each count above 0 occurs."""
    return place, kind, 0, [pack(column) for column in np.unique(counts[counts > 0], return_counts=True)]


def _tallied(parcels: DataFrame, *kinds: str) -> tuple[np.ndarray, np.ndarray]:
    """The tallies of all places added up: ascending counts and how often each occurs."""
    found = parcels.where(F.col("kind").isin(*kinds)).toArrow()
    counts, times = _joined(list(zip(*(found[name].to_pylist() for name in PARCEL_TYPES)))) if found.num_rows else np.zeros((2, 0), np.int64)
    counts, at = np.unique(counts, return_inverse=True)
    return counts, np.bincount(at, times, len(counts)).astype(np.int64)


def _shared_restaurant(asked: tuple[np.ndarray, np.ndarray], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted counts, 0 first, and the probability of a word asked for as often."""
    chances, unseen = shared_probabilities(*asked, seed)
    return np.concatenate([[0], asked[0]]), np.concatenate([[unseen], chances])


def _sums(place: int, places: int, pairs: list[np.ndarray], *values: np.ndarray) -> Iterator[Parcel]:
    """Sums of the pairs' values by context and by word, for the desks that add these up.

    Desks of contexts have even numbers and those of words odd ones."""
    for side in (0, 1):
        keys, at = np.unique(pairs[side], return_inverse=True)
        sums = [np.bincount(at, column, len(keys)).astype(np.int64) for column in values]
        for desk, parts in _deal(_mixed(keys) % places, keys, *sums):
            yield 2 * desk + side, "sums", place, parts


def _merge(places: int) -> Callable:
    """Add up the counts of the pairs at a place and send how many are seen once and more often."""
    def run(place: int, table: pa.Table) -> Iterator[Parcel]:
        contexts, words, counts = _joined(_of_kind(table, "pairs"))
        order = np.lexsort((words, contexts))
        contexts, words = contexts[order], words[order]
        first = np.flatnonzero(np.append(True, (np.diff(contexts) != 0) | (np.diff(words) != 0)))
        pairs = contexts[first], words[first], np.add.reduceat(counts[order], first)
        for kind, held in (("single", pairs[2] <= 1), ("seated", pairs[2] > 1)):
            yield place, kind, place, [pack(column[held]) for column in pairs]
        yield _tally(place, "tally", pairs[2])
        taught = pairs[2] > 0
        yield from _sums(place, places, [column[taught] for column in pairs], pairs[2][taught] == 1, pairs[2][taught] > 1)

    return run


def _settle(desk: int, table: pa.Table) -> Iterator[Parcel]:
    """Note the tables of pairs seen once, which stay, and answer with all tables, one for each pair at first."""
    sent = _of_kind(table, "sums")
    keys, once, more = _joined(sent)
    keys, at = np.unique(keys, return_inverse=True)
    once, more = (np.bincount(at, column, len(keys)).astype(np.int64) for column in (once, more))
    yield desk, "fixed", -1, [pack(column[more > 0]) for column in (keys, once)]
    if desk % 2:
        yield _tally(desk, "still", once[more == 0])
        yield _tally(desk, "tally", (once + more)[more > 0])
    for _, _, place, parts in sent:
        asked = unpack(parts[0])[unpack(parts[2]) > 0]
        yield place, "totals", desk, [pack(asked), pack((once + more)[np.searchsorted(keys, asked)])]


def _add_up(draws: int) -> Callable:
    """Answer each place with the totals of its contexts and words; tables are sums over ``draws``."""
    def run(desk: int, table: pa.Table) -> Iterator[Parcel]:
        yield from _of_kind(table, "drawn")
        sent = _of_kind(table, "sums")
        if sent:
            keys, *values = _joined(_of_kind(table, "fixed") + sent)
            keys, at = np.unique(keys, return_inverse=True)
            totals = [np.bincount(at, column, len(keys)).astype(np.int64) for column in values]
            if desk % 2:
                yield _tally(desk, "tally", np.rint(totals[-1] / draws).astype(np.int64))
            for _, _, place, parts in sent:
                at = np.searchsorted(keys, unpack(parts[0]))
                yield place, "totals", desk, [parts[0], *(pack(total[at]) for total in totals)]

    return run


def _totals(table: pa.Table, pairs: list[np.ndarray]) -> list[list[np.ndarray]]:
    """What the desks answered about the context and about the word of each pair."""
    found = []
    for side in (0, 1):
        keys, *totals = _joined([parcel for parcel in _of_kind(table, "totals") if parcel[2] % 2 == side])
        order = np.argsort(keys)
        at = order[np.searchsorted(keys[order], pairs[side])]
        found.append([total[at] for total in totals])
    return found


def _seat(discount: float, shared: tuple[np.ndarray, np.ndarray], places: int, sweep: int) -> Callable:
    """Draw the tables of each pair anew; keep them once the first sweeps are over."""
    def run(place: int, table: pa.Table) -> Iterator[Parcel]:
        pairs = _joined(_of_kind(table, "seated"))
        if len(pairs[0]):
            (opened,), (asked,) = _totals(table, pairs)
            above = shared[1][np.searchsorted(shared[0], asked)]
            tables = draw_tables(pairs[2], (STRENGTH + discount * opened) * above, discount, np.random.default_rng([sweep, place]))
            if sweep >= BURN_IN:
                yield place, "drawn", sweep, [pack(tables)]
            yield from _sums(place, places, pairs, tables)

    return run


def _all_pairs(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Contexts, words and counts of a place, and the sums of their tables over the kept sweeps."""
    single, seated = (_joined(_of_kind(table, kind)) for kind in ("single", "seated"))
    drawn = sum((unpack(parts[0]) for *_, parts in _of_kind(table, "drawn")), np.zeros(len(seated[0]), np.int64))
    return [np.concatenate(columns) for columns in zip(single, seated)], np.concatenate([single[2] * (SWEEPS - BURN_IN), drawn])


def _offer(places: int) -> Callable:
    """Send the customers and tables of all pairs."""
    def run(place: int, table: pa.Table) -> Iterator[Parcel]:
        pairs, tables = _all_pairs(table)
        yield from _sums(place, places, pairs, pairs[2], tables)

    return run


class PairModel:
    """Seated pairs: parcels with all that a place needs for the probabilities of its pairs."""

    def __init__(self, counted: DataFrame, places: int):
        spark = counted.sparkSession

        def stored(df: DataFrame, name: str) -> DataFrame:
            return write_and_read(df, scratch_path(spark, name))

        pairs = stored(_at_places(counted, _merge(places)), "pair-counts")
        self.counts, self.times = _tallied(pairs, "tally")
        self.discount = _discount(*(int(self.times[self.counts == k].sum()) for k in (1, 2)))
        seated, fixed = pairs.where("kind = 'seated'"), stored(_at_places(pairs.where("kind = 'sums'"), _settle), "fixed-tables")
        still, totals, drawn = _tallied(fixed, "still"), fixed, []
        for sweep in range(SWEEPS):
            asked = _added(still, _tallied(totals, "tally"))
            sent = _at_places(seated.union(totals.where("kind = 'totals'")),
                              _seat(self.discount, _shared_restaurant(asked, sweep), places, sweep))
            totals = stored(_at_places(sent.union(fixed.where("kind = 'fixed'")), _add_up(1)), "tables")
            drawn.append(totals.where("kind = 'drawn'"))
        held = pairs.where("kind IN ('single', 'seated')")
        for draws in drawn[BURN_IN:]:
            held = held.union(draws)
        totals = stored(_at_places(_at_places(held, _offer(places)), _add_up(SWEEPS - BURN_IN)), "totals")
        self.shared = _shared_restaurant(_tallied(totals, "tally"), SWEEPS)
        self.parcels = held.union(totals.where("kind = 'totals'"))

    def chances(self) -> Callable[[pa.Table], tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """A function from a place's parcels to its pairs, the counts of their words and their probabilities."""
        discount, (counts, shared) = self.discount, self.shared

        def run(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
            pairs, tables = _all_pairs(table)
            (customers, opened), (seen, asked) = _totals(table, pairs)
            draws = SWEEPS - BURN_IN
            above = shared[np.searchsorted(counts, np.rint(asked / draws).astype(np.int64))]
            own = pairs[2] - discount * tables / draws
            return pairs, seen, (own + (STRENGTH + discount * opened / draws) * above) / (STRENGTH + customers)

        return run

    def rows(self, least: int = 0) -> DataFrame:
        """``context``, ``word``, ``n``, ``seen``, the count of the word, and ``chance`` of pairs seen ``least`` times."""
        chances = self.chances()

        def run(table: pa.Table) -> pa.Table:
            pairs, seen, chance = chances(table)
            kept = pairs[2] >= least
            return pa.table({name: column[kept] for name, column in
                             zip(("context", "word", "n", "seen", "chance"), (*pairs, seen, chance))})

        return self.parcels.groupBy("place").applyInArrow(run, "context long, word long, n long, seen long, chance double")


def _added(*tallies: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    counts, at = np.unique(np.concatenate([tally[0] for tally in tallies]), return_inverse=True)
    return counts, np.bincount(at, np.concatenate([tally[1] for tally in tallies]), len(counts)).astype(np.int64)


def pair_probabilities(pairs: DataFrame) -> DataFrame:
    """``pair``, ``n``, ``seen``, the count of its word, and ``chance``, the word's probability in the context.

    ``pairs`` has a ``context``, a ``word`` and their count ``n``; a pair is their exclusive or.
    """
    places = 1 + pairs.count() // PLACE_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(_counted(*(column.to_numpy() for column in batch.columns), places))

    model = PairModel(map_arrow(pairs.select("context", "word", "n"), run, PARCEL), places)
    return model.rows().select(F.col("context").bitwiseXOR(F.col("word")).alias("pair"), "n", "seen", "chance")


def _pair_key(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for each pair."""
    return (contexts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ words.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)


def _short_key(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Ascending numbers for pairs whose context and word both have short numbers, and -1 for others."""
    return np.where(np.maximum(contexts, words) < SHORT_NUMBERS, contexts << 32 | words, -1)


def _score_texts(short: np.ndarray, order: np.ndarray, places: int, pairs: np.ndarray, scores: np.ndarray,
                 bases: np.ndarray) -> Callable:
    """Sum up what each text's pairs among the sorted ``pairs`` give, and ask the places for its others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _cut(batch):
                numbers, keys, sizes = _pairs(part.column(1), short, order)
                by_key = np.argsort(keys)
                of, keys = np.repeat(np.arange(len(sizes)), sizes)[by_key], keys[by_key]
                first = np.append(True, np.diff(keys) != 0)
                contexts, words = numbers[keys[first] >> 32], numbers[keys[first] & 0xFFFFFFFF]
                which = np.cumsum(first) - 1
                own = _short_key(contexts, words)
                at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
                carried = (pairs[at] == own if len(pairs) else np.zeros(len(own), bool))[which]
                found = at[which[carried]]
                ids, rest = part.column(0), which[~carried]
                sums = [np.bincount(of[carried], minlength=len(sizes)),
                        *(np.bincount(of[carried], values[found], len(sizes)).astype(float) for values in (bases, scores))]
                columns = [ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64), sizes, *sums]
                yield _batch([(block % places, "texts", block, [pack(column) for column in columns])] + [
                    (place, "asked", block, parts) for place, parts in
                    _deal(_place(contexts, words, places)[rest], contexts[rest], words[rest], of[~carried])])
                block += 1

    return run


def _answer_texts(chances: Callable, total: int, kinds: int) -> Callable:
    """Sum up what the asked pairs of each text give and hand it on to the text's block."""
    def run(place: int, table: pa.Table) -> Iterator[Parcel]:
        for _, kind, block, parts in _of_kind(table, "texts"):
            yield block, kind, place, parts
        asked = _of_kind(table, "asked")
        if asked:
            pairs, seen, chance = chances(table)
            keys = _pair_key(*pairs[:2])
            order = np.argsort(keys)
            keys, seen, scores = keys[order], seen[order], np.log10(chance[order])
            bases = _base(seen, total, kinds)
            for _, _, block, parts in asked:
                contexts, words, of = map(unpack, parts)
                at = np.searchsorted(keys, _pair_key(contexts, words))
                texts, of = np.unique(of, return_inverse=True)
                sums = [np.bincount(of, values[at], len(texts)) for values in (seen > 0, bases, scores)]
                yield block, "sums", place, [pack(texts), pack(sums[0].astype(np.int64)), *map(pack, sums[1:])]

    return run


def _base(seen: np.ndarray, total: int, kinds: int) -> np.ndarray:
    return np.log10((seen + 0.5) / (total + 0.5 * (kinds + 1)))


def _collect_scores(table: pa.Table) -> pa.Table:
    """The rows of a block of texts."""
    (_, _, _, parts), = _of_kind(table, "texts")
    ids, missing, sizes, known, base, score = map(unpack, parts)
    base, score = base.view(float).copy(), score.view(float).copy()
    for *_, parts in _of_kind(table, "sums"):
        texts, *sums = map(unpack, parts)
        for column, values in zip((known, base, score), (sums[0], sums[1].view(float), sums[2].view(float))):
            column[texts] += values
    return pa.table([pa.array(ids, mask=missing > 0), *map(pa.array, (sizes, known, base, score))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def _least(counts: np.ndarray, times: np.ndarray, most: int) -> int:
    """The least count, by ascending ``counts``, that no more than ``most`` have or exceed."""
    fits = counts[(np.cumsum(times[::-1])[::-1] <= most) & (counts > 0)]
    return int(fits[0]) if len(fits) else int(counts.max(initial=0)) + 1


def score_documents(docs: DataFrame, teaches: Column, carried_pairs: int = CARRIED_PAIRS) -> DataFrame:
    """Log probability of every document under a model of those that ``teaches`` selects.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (words on their own, half a count added to each) and ``score`` (this model), both
    as sums of decimal logarithms.  Null texts are empty and consist of their end.  Repeated rows are
    scored each.  Without training documents every token is unknown.

    Words are told apart by 64-bit hashes.  The probabilities of up to ``carried_pairs`` of
    the most frequent pairs go to every task and the others are joined, which gives the same scores.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(teaches, F.lit(False)).alias("teaches"), utf8("text").alias("text"))
    words = write_and_read(map_arrow(texts.select("teaches", "text"), _count_words, "word long, n long")
                           .groupBy("word").agg(F.sum("n").alias("n")), scratch_path(spark, "word-counts"))
    by_count = words.groupBy(F.col("word").isNotNull().alias("taught"), "n").agg(F.count("*").alias("words")).orderBy("n").toPandas()
    places = 1 + int((by_count["n"] * by_count["words"]).sum()) // PLACE_WORDS
    counts, times = (by_count[by_count["taught"]][name].to_numpy(np.int64) for name in ("n", "words"))
    total, kinds = int((counts * times).sum()), int(times.sum())

    frequent = words.where(F.col("word").isNotNull() & (F.col("n") >= _least(counts, times, SHORT_NUMBERS))).toArrow()
    short = frequent["word"].to_numpy().view(np.uint64)
    numbers = np.empty(len(short), np.int64)
    numbers[np.lexsort((short, -frequent["n"].to_numpy()))] = np.arange(len(short))
    by_hash = np.argsort(short)
    short, numbers = short[by_hash], numbers[by_hash]

    model = PairModel(map_arrow(texts.select("teaches", "text"), _count_pairs(short, numbers, places), PARCEL), places)
    carried = model.rows(max(1, _least(model.counts, model.times, carried_pairs))).toArrow()
    keys = _short_key(carried["context"].to_numpy(), carried["word"].to_numpy())
    order = np.argsort(keys)[(keys < 0).sum():]
    scores, bases = np.log10(carried["chance"].to_numpy())[order], _base(carried["seen"].to_numpy(), total, kinds)[order]
    asked = map_arrow(texts.select("doc_id", "text"), _score_texts(short, numbers, places, keys[order], scores, bases), PARCEL)
    return (_at_places(asked.union(model.parcels), _answer_texts(model.chances(), total, kinds))
            .groupBy("place").applyInArrow(_collect_scores, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; documents of fold 1 teach nothing."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    scored = score_documents(docs, ~in_fold("doc_id", 1))
    return scored.select("doc_id", in_fold("doc_id", 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
