"""Surrogates for personal data: keyed replacements of the same type, script and format.

Emails, telephone and card numbers, IPv4 addresses, access keys and names of
people are found in whole texts.  A replacement follows from the entity and a
secret key alone, so one entity gets the same one everywhere.  Letters and
digits keep their kind, case and separators, card numbers their check digit,
given names their gender and script, and Slavic surnames their gender's
ending.

Two entities may draw the same replacement, or one that exists in the corpus.
All distinct entities are therefore checked against each other in Spark; all
but the first of those that collide draw again until none is left.  Only these
redrawn entities have to be remembered; they are joined to the documents that
hold them.

Null and empty texts stay as they are.  Repeated rows are rewritten alike.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.storage import Workspace, broadcast_if_small
from ratewise.llm.words import blocks


KEY_SETTING, SAMPLE_KEY = "spark.ratewise.surrogates.key", "only for trials"

#: Common given names by script and gender.
GIVEN_NAMES = [names.split() for names in (
    """James John Robert Michael William David Thomas Peter Paul Hans Pierre Carlos Richard Joseph Charles Christopher
    Daniel Matthew Anthony Steven Andrew Kenneth Joshua Kevin Brian George Edward Ronald Timothy Jason Jeffrey Ryan Jacob
    Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Henry
    Stefan Andreas Klaus Jürgen Wolfgang Uwe Bernd Matthias Markus Sebastian Florian Lukas Felix Jonas Heinz Günter Karl
    Friedrich Jean Jacques Michel Philippe Nicolas Laurent François Olivier Julien Antoine Louis Luc Mathieu Guillaume José
    Juan Luis Antonio Manuel Francisco Javier Miguel Pedro Jorge Alejandro Fernando Diego Sergio Pablo Rafael Mohammed Ahmed
    Ali Omar Ivan Sergei Dmitri Alexei Andrei Marco Giovanni Giuseppe Luca Piotr Jan Lars Erik Raj Wei Hiroshi""",
    """Mary Anna Maria Sarah Laura Julia Emma Sophie Claire Elena Ingrid Carmen Patricia Jennifer Linda Elizabeth Barbara
    Susan Jessica Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah
    Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Helen Nicole Samantha Katherine Christine Rachel Catherine Olivia
    Ursula Monika Petra Sabine Renate Brigitte Andrea Claudia Susanne Heike Katrin Anja Lena Hannah Johanna Greta Marie
    Nathalie Isabelle Sylvie Françoise Monique Camille Chloé Léa Manon Juliette Élodie Isabel Ana Lucía Marta
    Pilar Cristina Sofía Paula Teresa Rosa Beatriz Fatima Aisha Natalia Olga Irina Tatiana Svetlana Giulia Chiara Francesca
    Agnieszka Katarzyna Astrid Priya Mei Yuki""",
    """Иван Сергей Дмитрий Алексей Андрей Михаил Николай Павел Олег Юрий Александр Владимир Евгений Виктор Игорь Максим
    Артём Антон Роман Денис Кирилл Константин Василий Пётр Борис Григорий Степан Фёдор Илья Егор Никита Анатолий Валерий
    Вячеслав Геннадий Леонид Станислав Тимур Руслан Вадим Виталий Даниил""",
    """Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Юлия Вера Екатерина Анастасия Дарья Александра Людмила Галина
    Марина Валентина Нина Ксения Полина Алина Виктория Евгения Оксана Лариса Тамара Зинаида Алла Маргарита Кристина Софья
    Варвара Елизавета Вероника Диана Яна Раиса Лидия Антонина""")]
#: Beginnings that tell the issuer of an access key; they stay.
KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[srp]k[-_](?:live_|test_|proj-)?)"
#: Forms of address that a surname follows.
TITLES = {"Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа"}
#: Letters that stand for each other: vowels and consonants of each script.
LETTERS = ["aeiou", "bcdfghklmnprstvz", "аеиоуя", "бвгдзклмнпрст", "0123456789"]

#: No entity begins between two small letters, which spares most places of a text the other tests.
_ENTITY = re.compile(rf"""(?!(?<=[a-z])[a-z])(?:
    (?P<email>[\w.+-]++@[\w-]+(?:\.[\w-]+)+)
  | (?P<address>(?<![\d.])\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?![\d]|\.\d))
  | (?P<phone>\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:[ .-]?\d{{2,4}}){{2,4}}(?!\d))
  | (?P<national>(?<![\w.+/-])(?:
        (?:[18][ .-]?)?(?:\(\d{{3}}\)[ ]?|\d{{3}}[ .-])\d{{3}}[ .-](?:\d{{4}}|\d{{2}}[ .-]\d{{2}})
      | 0\d(?:[ .-]\d{{2}}){{4}}
      | \(?0\d{{2,4}}\)?[ /-]{{1,3}}\d{{3,4}}[ -]?\d{{2,5}})(?![\w-]|\.\d))
  | (?P<card>(?<!\d)\d{{4}}(?:[ -]?\d{{4}}){{2}}[ -]?\d{{1,7}}(?!\d))
  | (?P<secret>(?<![0-9A-Za-z])(?=[A-F]*[a-f]*\d)(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}})(?![0-9A-Za-z]))
  | (?P<token>(?<![\w/+-])(?:{KEY_PREFIX}[\w-]{{16,}}
      | (?=[A-Z\d]*[a-z])(?=[a-z\d]*[A-Z])(?=[A-Za-z]*\d)[A-Za-z\d+/]{{24,}}={{0,2}})(?![\w/+-]))
  | (?P<name>\b[^\W\d_a-zа-я]\w+)(?=\.?[ ](?P<last>[^\W\d_a-zа-я][\w'’-]+)))""", re.VERBOSE)
_KINDS = {"national": "phone", "token": "secret"}
_GROUP = {name: group for group in GIVEN_NAMES for name in group}
_KIND = {letter: letters for letters in LETTERS for letter in letters}
_KIND |= {letter: LETTERS[0] for letter in "äöüáéíóúàèêëîïôûùyåæø"} | {letter: LETTERS[1] for letter in "jqwxßñç"}
_KIND |= {letter: LETTERS[2] for letter in "ёыэю"} | {letter: LETTERS[3] for letter in "жйфхцчшщъь"}


def find_entities(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of every entity; a person's given name and surname are two."""
    for match in _ENTITY.finditer(text):
        if not (first := match["name"]):
            yield match.start(), match.end(), _KINDS.get(match.lastgroup, match.lastgroup)
            continue
        if first in _GROUP:
            yield match.start(), match.end(), "given"
        if (first in _GROUP or first in TITLES) and match["last"] not in _GROUP:
            yield *match.span("last"), "surname"


def canonical(kind: str, entity: str) -> str:
    """What all spellings of one entity have in common."""
    if kind in ("phone", "card"):
        return re.sub(r"\D", "", entity)
    entity = entity.lower()
    return entity[:-1] if kind == "surname" and entity.endswith(("ова", "ева", "ина")) else entity


def _redraw(entity: str, noise: bytes) -> str:
    """Letters and digits exchanged within their kind; case and everything else stays."""
    out = []
    for letter, draw in zip(entity, noise):
        kind = _KIND.get(letter.lower())
        new = kind[draw % len(kind)] if kind else letter
        out.append(new.upper() if letter.isupper() else new)
    return "".join(out)


def _valid_card(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0


def surrogate(kind: str, entity: str, key: str, draw: int = 0) -> str:
    """The replacement of an entity; each ``draw`` gives another one."""
    core = canonical(kind, entity)
    noise = hashlib.shake_256(repr((key, kind, core, draw)).encode()).digest(len(entity) + 8)
    if kind == "given":
        order = sorted(_GROUP[entity], key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        return order[(order.index(entity) + 1) % len(order)]
    if kind == "address":
        return ".".join(str(1 + b % 254) for b in noise[:4])
    if kind == "secret" and not re.fullmatch("[0-9a-f]+|[0-9A-F]+", entity):
        fixed = re.match(f"{KEY_PREFIX}?", entity).end()
        return entity[:fixed] + _redraw(entity[fixed:], noise)
    if kind == "secret":
        new = noise.hex()[:len(entity)].ljust(len(entity), "0")
        return new.upper() if entity.isupper() else new
    if kind == "email":
        name, host = core.split("@")
        more = noise[:draw // 8].hex()  # short names run out of replacements
        return f"{_redraw(name, noise)}{more}@{_redraw(host.split('.')[0], noise[::-1])}.example.com"
    if kind == "surname":
        stem, ending = entity[:len(core)], entity[len(core):]
        fixed = next((e for e in ("ов", "ев", "ин") if stem.lower().endswith(e)), "")
        new = _redraw(stem[:len(stem) - len(fixed)], noise)
        return new + _redraw("an" * (draw // 8), noise[::-1]) + stem[len(stem) - len(fixed):] + ending
    digits = list(_redraw(core, noise))
    if kind == "phone":
        country = 1 if core[0] in "17" else 2
        digits[:country] = core[:country]
    else:
        wanted = _valid_card(core)
        digits[-1] = next(d for d in "0123456789" if _valid_card("".join(digits[:-1]) + d) == wanted)
    new = iter(digits)
    more = "".join(str(b % 10) for b in noise[-8:][:draw // 8]) if kind == "phone" else ""  # short numbers run out too
    return re.sub(r"\d", lambda _: next(new), entity) + more


def _entities(batches):
    """Distinct entities of each block."""
    for block in blocks(batches):
        rows = {(kind, canonical(kind, text[a:b]), text[a:b]) for text in block.column("text").to_pylist() if text
                for a, b, kind in find_entities(text) if kind != "given"}
        rows = {(kind, core): (kind, core, entity) for kind, core, entity in sorted(rows)}.values()
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else [[]] * 3)],
                                         names=["kind", "core", "entity"])


def redrawn_entities(documents: DataFrame, key: str, work: Workspace) -> DataFrame:
    """Entities (kind, core) whose first replacement was taken, with the ``draw`` that is free."""
    known = work.store(documents.select("text").mapInArrow(_entities, "kind string, core string, entity string")
                       .groupBy("kind", "core").agg(F.min("entity").alias("entity")), "entities")

    def drawn(draw: int):
        def run(batches):
            for batch in batches:
                new = [canonical(k, surrogate(k, e, key, draw)) for k, e in
                       zip(batch.column("kind").to_pylist(), batch.column("entity").to_pylist())]
                yield batch.append_column("new", pa.array(new, pa.string()))
        return run

    schema = "kind string, core string, entity string, new string"
    taken, todo, settled, draw = known.select("kind", F.col("core").alias("new")), known, None, 0
    while True:
        tried = work.store(todo.mapInArrow(drawn(draw), schema), f"drawn-{draw}")
        free = tried.join(taken, ["kind", "new"], "left_anti")
        first = free.groupBy("kind", "new").agg(F.min("core").alias("core"))
        won = work.store(first.withColumn("draw", F.lit(draw)), f"won-{draw}")
        todo = work.store(todo.join(won, ["kind", "core"], "left_anti"), f"todo-{draw + 1}")
        if draw:
            settled = won if settled is None else settled.unionByName(won)
        if todo.isEmpty():
            return (settled if settled is not None else won.limit(0)).select("kind", "core", "draw")
        taken, draw = taken.unionByName(won.select("kind", "new")), draw + 1


def _mentions(batches):
    for block in blocks(batches):
        rows = [(doc, kind, canonical(kind, text[a:b]))
                for doc, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()) if text
                for a, b, kind in find_entities(text)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.string(), pa.string()))], names=["doc_id", "kind", "core"])


def _rewrite(key: str):
    def run(batches):
        for block in blocks(batches):
            texts, counts = [], []
            for text, again in zip(block.column("text").to_pylist(), block.column("redrawn").to_pylist()):
                draws, parts, done = {(r["kind"], r["core"]): r["draw"] for r in again or []}, [], 0
                found = list(find_entities(text or ""))
                for a, b, kind in found:
                    draw = draws.get((kind, canonical(kind, text[a:b])), 0)
                    parts += [text[done:a], surrogate(kind, text[a:b], key, draw)]
                    done = b
                texts.append("".join([*parts, text[done:]]) if found else text)
                counts.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                names=["doc_id", "text", "n_replaced"])
    return run


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, the text with every entity replaced, and the number of replacements."""
    work = Workspace(documents, "surrogates")
    texts = documents.select("doc_id", "text")
    redrawn = redrawn_entities(texts, key, work)
    kind = "array<struct<kind:string,core:string,draw:int>>"
    if redrawn.isEmpty():
        marked = texts.withColumn("redrawn", F.lit(None).cast(kind))
    else:
        held = work.store(texts.mapInArrow(_mentions, "doc_id bigint, kind string, core string")
                          .join(broadcast_if_small(redrawn), ["kind", "core"])
                          .groupBy("doc_id").agg(F.collect_set(F.struct("kind", "core", "draw")).alias("redrawn")), "held")
        marked = texts.join(broadcast_if_small(held), "doc_id", "left")
    return marked.mapInArrow(_rewrite(key), "doc_id bigint, text string, n_replaced bigint")


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced; the key is the session's, or one for trials."""
    return replace_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.conf.get(KEY_SETTING, SAMPLE_KEY))
