"""Score texts with a hierarchical Pitman-Yor language model.

Words are dishes, their occurrences customers. Every word has a restaurant, in
which the words that follow it eat; texts begin in that of a text's end. All
restaurants share one parent: each of their tables orders there as one
customer. The parent's tables draw from all words alike. Seating is sampled by
Gibbs sweeps, which draw all tables given those of the sweep before.

Restaurants are rows of (context, word, customers), so none is held whole.
Words go by 64-bit hashes. A pair of words that occurs once always has one
table, so only a hash of it is stored.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType

from lakelayers.llm.texts import TEXT, as_bytes, discard, slices, written

END = b"\n"
HELD_WORDS = 400_000
HELD_PAIRS = 4_000_000
FREQUENT_WORDS = 2_000_000
FREQUENT_PAIRS = 3_000_000
MARK_BITS = 28
SEATED = 128
SEATED_ROWS = 100_000
SWEEPS = 3
STRENGTH = 1.0
CLEAN = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens_of(texts: list[bytes]) -> tuple[list[bytes], list[int]]:
    """Words and text ends of all texts, and each text's number of them."""
    words, counts = [], []
    for text in texts:
        found = text.lower().split()
        words += found
        words.append(END)
        counts.append(len(found) + 1)
    return words, counts


class Names(dict):
    """Numbers words as they come, a text's end first; ``hashes`` has the hash of each one."""

    def __init__(self):
        super().__init__()
        self.hashes = array("q")
        self[END]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.hashes.append(int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True))
        return number

    def of(self, words: list[bytes]):
        """The number of each word and of the one before it."""
        import numpy as np

        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return numbers, np.r_[0, numbers][:-1]


def pair_key(context, word):
    """One hash for a word behind another, from columns or arrays of hashes."""
    if isinstance(context, Column):
        return F.shiftleft(context, 1).bitwiseXOR(word)
    return context << 1 ^ word


def kept(df: DataFrame) -> DataFrame:
    """Like :func:`written`, but the shuffle files go once the rows are written."""
    conf = df.sparkSession.conf
    before = conf.get(CLEAN, "false")
    conf.set(CLEAN, "true")
    try:
        return written(df)
    finally:
        conf.set(CLEAN, before)


def count_pairs(docs: DataFrame, text_column: str) -> DataFrame:
    """How often each word follows each other one (``context``), and occurs at all (without a context).

    A pair that occurs once has only its ``key``.
    """

    def partial(batches):
        import numpy as np
        import pyarrow as pa

        names, seen = Names(), []

        def told():
            keys, counts = merged(seen)
            hashes = np.array(names.hashes)
            for start in range(0, len(keys), 50_000):
                part = keys[start : start + 50_000]
                yield made(hashes[part >> 32], hashes[part & 0xFFFFFFFF], counts[start : start + 50_000])
            totals = np.bincount(keys & 0xFFFFFFFF, counts, len(hashes)).astype(np.int64)
            found = np.flatnonzero(totals)
            yield made(pa.nulls(len(found), pa.int64()), hashes[found], totals[found])

        def made(*columns):
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["context", "word", "customers"])

        for part in slices(batches):
            words, before = names.of(tokens_of(as_bytes(part.column(0)))[0])
            seen.append(np.unique(before << 32 | words, return_counts=True))
            if len(seen) > 4:
                seen = [merged(seen)]
            if len(names) > HELD_WORDS or sum(len(k) for k, _ in seen) > HELD_PAIRS:
                yield from told()
                names, seen = Names(), []
        if seen:
            yield from told()

    parts = docs.select(F.col(text_column).alias(TEXT)).mapInArrow(partial, "context long, word long, customers long")
    counts = parts.repartition("context", "word").groupBy("context", "word").agg(F.sum("customers").alias("customers"))
    once = F.col("context").isNotNull() & (F.col("customers") == 1)
    key = F.when(once, pair_key(F.col("context"), F.col("word"))).alias("key")
    return counts.select(*[F.when(~once, F.col(c)).alias(c) for c in counts.columns], key)


def merged(seen):
    """Counts by key, from several such."""
    import numpy as np

    if len(seen) == 1:
        return seen[0]
    keys, place = np.unique(np.concatenate([k for k, _ in seen]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in seen])).astype(np.int64)


@dataclass
class Model:
    """What all words share, and the parent restaurant.

    ``total`` and ``words`` count the training tokens and the different ones,
    ``tables`` the parent's customers and ``parent_tables`` its tables.
    ``parent`` has a row for each word: its ``total``, its customers in the
    parent (``tables``) and tables there (``parent_tables``), and the tables of
    the restaurant behind it (``own_tables``).
    """

    total: int
    words: int
    discount: float
    parent_discount: float
    tables: float = 0.0
    parent_tables: float = 0.0
    parent: DataFrame | None = None

    def taste(self, customers: Column, tables: Column) -> Column:
        """The parent's probability of a word with so many customers and tables there; an unseen one has none."""
        drawn = (STRENGTH + self.parent_discount * self.parent_tables) / (self.words + 1)
        return (customers - self.parent_discount * tables + drawn) / (STRENGTH + self.tables)


def discount_of(once: int | None, twice: int | None) -> float:
    """The discount that fits so many words with one customer, and with two."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def train(docs: DataFrame, text_column: str) -> tuple[Model, DataFrame]:
    """Fit the model to whole texts; a null text counts as empty.

    Also returns the seating: the ``customers`` and ``tables`` of each word in
    each restaurant, by the :func:`pair_key` of both (``key``).
    """
    counts = kept(count_pairs(docs, text_column))
    once, several = counts.where("key IS NOT NULL").select("key"), counts.where("context IS NOT NULL").drop("key")
    several = several.withColumn("tables", F.lit(1.0))
    # Each occurrence of a word is a customer, and so is the word behind it. One table for each pair leaves out those who join one.
    total = F.col("customers")
    totals = counts.where("context IS NULL AND key IS NULL").select("word", total.alias("total"), *[total.cast("double").alias(c) for c in ("tables", "own_tables")])
    words = kept(by_word(totals.unionByName(sides(several, 1.0 - total))))
    rare = lambda column: [F.count_if(F.col(column) == n) for n in (1, 2)]
    total, size, *few = words.agg(F.sum("total"), F.count("*"), *rare("tables")).first()
    seen = counts.agg(F.count("key"), F.count_if(F.expr("context IS NOT NULL AND customers = 2"))).first()
    model = Model(total or 0, size, discount_of(*seen), discount_of(*few), parent_tables=size)
    seat_parent(model, words)
    for sweep in range(SWEEPS):
        before, several = several, seat_words(model, several, sweep)
        if sweep:
            discard(before)
        seat_parent(model, by_word(words.unionByName(sides(several.where("tables > 1"), F.col("tables") - 1))))
    discard(words)
    several = several.select(pair_key(F.col("context"), F.col("word")).alias("key"), "customers", "tables")
    return model, once.select("key", F.lit(1).cast("long").alias("customers"), F.lit(1.0).alias("tables")).unionByName(several)


def sides(pairs: DataFrame, tables: Column) -> DataFrame:
    """The tables that each pair adds to its word in the parent, and to the restaurant it stands in."""
    names, none = ("word", "total", "tables", "own_tables"), F.lit(0.0)
    rows = [(F.col("word"), F.lit(0).cast("long"), tables, none), (F.col("context"), F.lit(0).cast("long"), none, tables)]
    return pairs.select(F.inline(F.array(*[F.struct(*[c.alias(n) for c, n in zip(row, names, strict=True)]) for row in rows])))


def by_word(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("total", "tables", "own_tables")])


def seat_parent(model: Model, words: DataFrame) -> None:
    """Draw the parent's tables, given its customers."""
    pull = F.lit(STRENGTH + model.parent_discount * max(0.0, model.parent_tables - 1))
    rows = words.select("*", F.xxhash64("word").alias("draw"), F.col("tables").alias("of"), pull.alias("pull"), F.lit(1 / (model.words + 1)).alias("taste"))
    before, model.parent = model.parent, kept(seat(rows, "parent_tables", model.parent_discount, 0.0))
    if before is not None:
        discard(before)
    model.tables, model.parent_tables = (x or 0.0 for x in model.parent.agg(F.sum("tables"), F.sum("parent_tables")).first())


def seat_words(model: Model, pairs: DataFrame, sweep: int) -> DataFrame:
    """Draw the tables of words in their restaurants, given all others."""
    known = model.parent.where("total > 1").select("word", F.col("tables").alias("all"), "parent_tables", "own_tables", "total")
    least = least_level(known, "total", FREQUENT_WORDS)
    # No word is rarer than a pair with it, so these pairs have only words that tasks hold.
    held = pairs.where(level("customers") >= least)
    rest = pairs.where(level("customers") < least).join(known.select("word", "all", "parent_tables"), "word")
    rest = rest.join(known.select(F.col("word").alias("context"), "own_tables"), "context")
    common = known.where(level("total") >= least).drop("total")
    shared = pairs.sparkSession.sparkContext.broadcast(sorted_columns(common))
    rows = held.mapInArrow(add_words(shared), StructType([*held.schema.fields, *common.schema.fields[1:]])).unionByName(rest)
    seated = seat(
        rows.select(
            "context",
            "word",
            "customers",
            F.xxhash64("context", "word", F.lit(sweep)).alias("draw"),
            F.col("customers").cast("double").alias("of"),
            (STRENGTH + model.discount * (F.col("own_tables") - F.col("tables"))).alias("pull"),
            model.taste(F.col("all") - F.col("tables"), F.col("parent_tables")).alias("taste"),
        ),
        "tables",
        model.discount,
        1 / (STRENGTH + model.tables),
    )
    seated = kept(seated)
    shared.destroy()
    return seated


def add_words(shared):
    """Adds to pairs what the parent has of their words, and the restaurant's own tables.

    ``shared`` has columns for these, behind one of words that has all that occur.
    """

    def run(batches):
        import pyarrow as pa

        keys, *parent, own = shared.value
        for batch in larger(batches, SEATED_ROWS):
            context, word = (places(batch.column(c).to_numpy(), keys) for c in ("context", "word"))
            found = [*(c[word] for c in parent), own[context]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], names=[*batch.schema.names, "all", "parent_tables", "own_tables"])

    return run


def seat(rows: DataFrame, name: str, discount: float, rise: float) -> DataFrame:
    """The rows with a number of tables, drawn for ``of`` customers, in place of their last four columns.

    ``draw`` is a random number, ``pull`` the restaurant's liking for new
    tables and ``taste`` the probability that one serves this word, which grows
    by ``rise`` with each that does.
    """
    kept = rows.schema.fields[:-4]
    schema = StructType([*kept, StructField(name, DoubleType())])

    def run(batches):
        import pyarrow as pa

        ways = table_ways(discount)
        for batch in larger(batches, SEATED_ROWS):
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns[-4:]]
            tables = draw_tables(*values, rise, discount, ways)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], pa.array(tables)], names=schema.names)

    return rows.mapInArrow(run, schema)


def larger(batches, rows: int):
    """The same rows in batches of at least ``rows``, but for the last one."""
    import pyarrow as pa

    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= rows:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def table_ways(discount: float):
    """Log weights of seating c customers at t tables, by [c, t], up to ``SEATED``."""
    import numpy as np

    ways = np.full((SEATED + 1, SEATED + 1), -np.inf)
    ways[1, 1] = 0
    tables = np.arange(SEATED + 1)
    for c in range(1, SEATED):
        joined = np.log(np.maximum(c - discount * tables, 1e-300)) + ways[c]
        ways[c + 1] = np.logaddexp(joined, np.r_[-np.inf, ways[c, :-1]])
    return ways


def draw_tables(draw, customers, pull, taste, rise: float, discount: float, ways):
    """Numbers of tables from their distribution, given all other tables."""
    import numpy as np

    tables = np.ones(len(customers))
    chance = (draw >> 11) / 2.0**53 + 0.5
    seated = np.minimum(customers, SEATED).astype(np.int64)
    # Rows of similar counts go together, as few customers need few columns.
    order = np.argsort(seated, kind="stable")
    order = order[np.searchsorted(seated[order], 2) :]
    edges = np.searchsorted(seated[order], [3, 5, 9, 17, 33, 65])
    for group in np.split(order, edges):
        for rows in np.split(group, range(8192, len(group), 8192)):
            if len(rows):
                most = int(seated[rows].max())
                opened = np.arange(most)
                # Opening table j + 1 takes the restaurant's pull and the parent's taste for the word.
                new = (pull[rows, None] + discount * opened) * np.maximum(taste[rows, None] + rise * opened, 1e-300)
                weights = ways[seated[rows], 1 : most + 1] + np.cumsum(np.log(new), axis=1)
                weights = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
                tables[rows] += (weights < chance[rows, None] * weights[:, -1:]).sum(axis=1)
    many = np.flatnonzero(customers > SEATED)
    many = many[np.argsort(draw[many])]
    if len(many):
        rng = np.random.default_rng(int(draw[many[0]]) & 0xFFFFFFFF)
        tables[many] = seat_more(tables[many], customers[many], pull[many], taste[many], rise, discount, rng)
    return tables


def seat_more(tables, customers, pull, taste, rise: float, discount: float, rng):
    """Seat the customers after the first ``SEATED``, in groups that grow by a quarter."""
    import numpy as np

    seated = float(SEATED)
    while (more := customers > seated).any():
        rows = np.flatnonzero(more)
        now = np.minimum(customers[rows] - seated, seated / 4)
        new = (pull[rows] + discount * tables[rows]) * (taste[rows] + rise * tables[rows])
        chance = new / (new + seated + now / 2 - discount * tables[rows])
        tables[rows] += rng.binomial(np.maximum(now, 1).astype(np.int64), np.clip(chance, 0, 1))
        seated *= 1.25
    return tables


@dataclass
class Held:
    """What tasks hold of a table with keys: the most frequent ones in order, and their values.

    Two more values follow in each column: that of any key seen once, and a
    filler for unknown ones. ``marks`` has a bit for each key that was seen more
    often but is not held, at the place that its own first bits name.
    """

    keys: object
    columns: list
    marks: object

    def places(self, sought, learned: bool):
        """Where the values of each key stand: -1 if unknown, -2 if seen once, which is sure only of what was ``learned``."""
        import numpy as np

        found = places(sought, self.keys)
        if learned:
            missing = np.flatnonzero(found < 0)
            found[missing[~marked(sought[missing], self.marks)]] = -2
        return found


def places(sought, keys):
    """Where each value stands in a sorted array, or -1."""
    import numpy as np

    found = np.full(len(sought), -1)
    if len(keys):
        order = np.argsort(sought)
        at = np.minimum(np.searchsorted(keys, sought[order]), len(keys) - 1)
        found[order] = np.where(keys[at] == sought[order], at, -1)
    return found


def marks_of(keys: DataFrame):
    """A bit for each key, at the place that its own first bits name."""
    import numpy as np

    bit = F.shiftrightunsigned(keys.columns[0], 64 - MARK_BITS)
    marks = np.zeros((1 << MARK_BITS - 15, 4096), np.uint8)
    for block, bits in keys.groupBy(F.shiftright(bit, 15)).agg(F.bitmap_construct_agg(bit.bitwiseAND(32767))).collect():
        marks[block] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def marked(keys, marks):
    """Which keys have their bit; others may share it."""
    import numpy as np

    if not len(marks):
        return np.zeros(len(keys), bool)
    bit = keys.view(np.uint64) >> np.uint64(64 - MARK_BITS)
    return (marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def only_marked(rows: DataFrame, marks) -> DataFrame:
    """The rows whose first column has its bit."""
    import pyarrow as pa

    shared = rows.sparkSession.sparkContext.broadcast(pa.compress(marks, codec="lz4", asbytes=True))

    def run(batches):
        import numpy as np
        import pyarrow as pa

        marks = np.frombuffer(pa.decompress(shared.value, 1 << MARK_BITS - 3, codec="lz4"), np.uint8)
        for batch in batches:
            yield batch.filter(pa.array(marked(batch.column(0).to_numpy(), marks)))

    return rows.mapInArrow(run, rows.schema)


def level(count: str) -> Column:
    """Steps of counts, eight for each doubling."""
    return F.floor(F.log2(count) * 8)


def least_level(rows: DataFrame, count: str, most: int) -> int:
    """The least :func:`level` from which on there are up to ``most`` rows."""
    least, held = 1 << 10, 0
    for found, size in sorted(rows.groupBy(level(count)).count().collect(), reverse=True):
        held += size
        if held > most:
            break
        least = found
    return least


def hold(rows: DataFrame, count: str, most: int, once: list[float]) -> Held:
    """Hold the rows of the highest counts, up to about ``most`` and never more; the first column is the key."""
    import numpy as np

    rows = rows.where(F.col(count) > 1)
    least = least_level(rows, count, most)
    keys, *columns = sorted_columns(rows.where(level(count) >= least).drop(count))
    others = rows.where(level(count) < least)
    marks = np.zeros(0, np.uint8) if others.isEmpty() else marks_of(others)
    return Held(keys, [np.r_[c, o, 1.0] for c, o in zip(columns, once, strict=True)], marks)


def sorted_columns(rows: DataFrame) -> list:
    """A small table's columns as arrays, in the order of the first one."""
    import numpy as np

    columns = [c.to_numpy() for c in rows.toArrow().columns]
    order = np.argsort(columns[0])
    return [c[order] for c in columns]


def score(
    docs: DataFrame, id_column: str, text_column: str, model: Model, seating: DataFrame, learned: Column | None = None
) -> DataFrame:
    """log10 probabilities of each whole text, its end included.

    Columns: ``id_column``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` (by word counts alone, each half an occurrence
    more) and ``score`` (the model's). All unseen words together are one event.
    A null text is empty and holds only its end.

    The most frequent words and pairs of words are sent to all tasks; others
    meet their seating in joins. ``learned`` may tell which texts the model was
    trained on: most of their other pairs then need no join, as they are known
    to have occurred once. Rows that repeat an id all stay.
    """
    none = F.lit(0.0)
    counts = F.log10((F.coalesce("total", F.lit(0)) + 0.5) / (model.total + 0.5 * (model.words + 1)))
    taste = model.taste(F.coalesce("tables", none), F.coalesce("parent_tables", none))
    pull, room = STRENGTH + model.discount * F.coalesce("own_tables", none), STRENGTH + F.coalesce("total", F.lit(0))
    own = seating.select("key", (F.col("customers") - model.discount * F.col("tables")).alias("own"), "customers")
    values = [c.cast("double") for c in (counts, taste, pull, room)]
    single = [F.lit(1.0).alias(c) for c in ("total", "tables", "parent_tables", "own_tables")]
    once = list(docs.sparkSession.range(1).select(*single).select(*values).first())
    words = hold(model.parent.select("word", *values, F.col("total").alias("count")), "count", FREQUENT_WORDS, once)
    pairs = hold(own, "customers", FREQUENT_PAIRS, [1 - model.discount])
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))
    sums = [StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())]
    keys = [StructField("context", LongType()), StructField("key", LongType()), StructField("odds", FloatType())]
    schema = StructType([docs.schema[id_column], StructField("row no", LongType()), *sums, *keys])

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark.sql.pandas.types import to_arrow_type

        held_words, held_pairs = shared.value
        base, taste, pull, room = held_words.columns
        (own,) = held_pairs.columns
        names, known = Names(), {}
        kinds = {f.name: to_arrow_type(f.dataType) for f in [*sums, *keys]}

        def made(ids, rows, **columns):
            filled = [pa.array(columns[n]).cast(kind) if n in columns else pa.nulls(len(rows), kind) for n, kind in kinds.items()]
            return pa.RecordBatch.from_arrays([ids if len(ids) else pa.nulls(len(rows), ids.type), pa.array(rows), *filled], names=schema.names)

        parts = ((part.filter(pc.equal(part.column(3), seen)), seen) for part in slices(batches) for seen in (True, False))
        for part, seen in parts:
            if not part.num_rows:
                continue
            if len(names) > HELD_WORDS:
                names, known = Names(), {}
            tokens, sizes = tokens_of(as_bytes(part.column(2)))
            now, before = names.of(tokens)
            # What depends on two words only is found once for each pair in the slice.
            pair, which = np.unique(before << 32 | now, return_inverse=True)
            context, word = pair >> 32, pair & 0xFFFFFFFF
            hashes = np.array(names.hashes)
            place = known.get(seen, np.zeros(0, np.int64))
            place = known[seen] = np.r_[place, held_words.places(hashes[len(place) :], seen)]
            behind, at = place[context], place[word]
            held = (behind != -1) & (at != -1)
            fresh = pull[behind] * taste[at]
            key = pair_key(hashes[context], hashes[word])
            found = held_pairs.places(key, seen)
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            by = lambda values: np.add.reduceat(np.where(held, values, 0)[which], starts)
            ids, row = part.column(0), part.column(1).to_numpy()
            yield made(
                ids,
                row,
                n_tokens=np.array(sizes),
                n_known=by(1),
                base_score=by(base[at]),
                score=by(np.log10((fresh + np.where(found == -1, 0.0, own[found])) / room[behind])),
            )
            owner = np.repeat(row, sizes)
            other, rare = (held & (found == -1))[which], ~held[which]
            yield made(ids[:0], owner[other], key=key[which[other]], odds=1 / fresh[which[other]])
            yield made(ids[:0], owner[rare], key=hashes[now[rare]], context=hashes[before[rare]])

    learned = F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))
    rows = docs.select(id_column, F.monotonically_increasing_id().alias("row no"), F.col(text_column).alias(TEXT), learned.alias("learned"))
    rows = kept(rows.mapInArrow(run, schema))
    shared.destroy()
    known = F.col("total").isNotNull().cast("long").alias("n_known")
    rare = rows.where("context IS NOT NULL").select("row no", "context", F.col("key").alias("word")).join(model.parent, "word", "left")
    rare = rare.select("row no", "context", "word", known, counts.alias("base_score"), taste.alias("taste"))
    rare = rare.join(model.parent.select(F.col("word").alias("context"), "total", "own_tables"), "context", "left")
    fresh = pull * F.col("taste")
    key = pair_key(F.col("context"), F.col("word")).alias("key")
    rare = rare.select("row no", "n_known", "base_score", F.log10(fresh / room).alias("score"), key, (1 / fresh).cast("float").alias("odds"))
    others = rows.where("odds IS NOT NULL").select("row no", F.lit(0).cast("long").alias("n_known"), none.alias("base_score"), none.alias("score"), "key", "odds")
    # A pair seen in training is likelier than the same words apart.
    gain = F.log10(1 + F.coalesce("own", none) * F.col("odds"))
    asked = rows.where("key IS NOT NULL").select(F.when(F.col("context").isNull(), F.col("key")).otherwise(pair_key(F.col("context"), F.col("key"))).alias("key"))
    joined = others.unionByName(rare).join(only_marked(own.select("key", "own"), marks_of(asked)), "key", "left")
    joined = joined.select("row no", "n_known", "base_score", (F.col("score") + gain).alias("score"))
    texts = rows.where("n_tokens IS NOT NULL").drop("context", "key", "odds")
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    summed = texts.unionByName(joined, allowMissingColumns=True).groupBy("row no").agg(F.first(id_column, ignorenulls=True).alias(id_column), *sums)
    return summed.drop("row no")
