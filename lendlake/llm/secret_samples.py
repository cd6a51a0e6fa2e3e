"""Synthetic training samples for the secret model, for users without labelled data.

Real keys are random bytes in one of a few encodings, so encoded hash digests are representative positive samples.
Negative samples are identifiers in common naming styles, built from corpus words and a programming vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_add,
    elt,
    explode,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    sha2,
    substr,
    translate,
    unhex,
    upper,
    xxhash64,
)

from lendlake.llm.corpus import sanitize_text
from lendlake.llm.expressions import nested_literal

# Words that commonly appear in code identifiers and URLs.
PROGRAMMING_WORDS = """
abstract access account adapter add address admin analyze api application array async attribute authorization backup
base batch block body buffer build button byte cache callback change check child class click client close column
command component config connection content context controller convert copy count create current customer data database
debug default delete description development dialog display document download element empty enable engine entity error
event example exception execute exists export factory fetch field file filter find fixed flag folder format frame
function get global graph group handler hash header height helper host html http id image implementation import index
info initialize input insert instance interface internal item java job join json key keyboard label language layout
length library limit line link list listener load local lock log manager map max member memory message method min model
module name network next node notification null number object offset open option order output override package page
parameter parse password path payment policy position private process product project property provider proxy public
query queue quick range read record reference register remove render request resource response result return row run
save schema search security select serialize server service session set settings size socket source sql start state
static status storage stream string support switch sync system table target task template test text thread time timeout
token transaction type unique update url user util validate value version view visible widget width window work wrapper
write xml year zone
""".split()


def _pick_choice(choices: list[Column], selector: Column) -> Column:
    return elt((pmod(selector, lit(len(choices))) + 1).cast("int"), *choices)


def _random_string(seed: Column) -> Column:
    hex_digest = sha2(seed.cast("string"), 384)
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/", "")
    encodings = [
        hex_digest,
        upper(hex_digest),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
    ]
    return _pick_choice([*encodings, upper(alphanumeric), lower(alphanumeric)], seed)


def _generate_identifier(phrase: Column) -> Column:
    """Format a phrase as an identifier in a common naming style, sometimes with a counter, date or long number."""
    words = lower(phrase)
    number = pmod(xxhash64(phrase), lit(10**12))
    snake = translate(words, " ", "_")
    pascal = translate(initcap(words), " ", "")
    kebab = translate(words, " ", "-")
    path = translate(words, " ", "/")
    camel = concat(left(words, lit(1)), substr(pascal, lit(2)))
    date = date_add(lit("1995-01-01").cast("date"), (number % 12_000).cast("int"))
    numbered_styles = [
        concat(camel, number % 100),
        concat_ws("/", date, kebab),
        concat_ws("_", snake, number),
    ]
    plain_styles = [
        snake,
        upper(snake),
        pascal,
        camel,
        kebab,
        path,
        lower(pascal),
        upper(pascal),
    ]
    return _pick_choice(
        [*plain_styles, translate(initcap(words), " ", "_"), *numbered_styles],
        F.hash(phrase),
    )


def _generate_filler(phrase: Column) -> Column:
    """Generate a divider or placeholder by repeating one symbol or one letter of the phrase."""
    letters = translate(lower(phrase), " ", "")
    letter = substr(letters, pmod(F.hash(phrase), length(letters)) + 1, lit(1))
    return repeat(
        _pick_choice(
            [letter, letter, letter, upper(letter), *map(lit, "-_/+0")],
            xxhash64(phrase),
        ),
        5,
    )


def _sample_texts(docs: DataFrame, max_documents: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes, so the result does not depend on partitioning."""
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    hash_cutoff = (
        texts.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_documents)
        .agg(F.max("draw"))
        .first()[0]
    )
    return texts.filter(col("draw") <= lit(hash_cutoff)).select("text").distinct()


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 500, num_generated: int = 20_000
) -> DataFrame:
    """Build training samples (value, is_random) for :func:`lendlake.llm.secret_scan.train_secret_model`.

    :param max_documents: maximum number of texts in ``docs`` to extract phrases from. ``docs`` may be empty.
    :param num_generated: number of random strings to generate, and also of identifiers built from programming words.
    """
    ids = docs.sparkSession.range(num_generated)
    vocabulary = nested_literal(PROGRAMMING_WORDS, "array<string>")
    sampled_words = (
        vocabulary[pmod(F.hash("id", lit(i)), lit(len(PROGRAMMING_WORDS)))]
        for i in range(3)
    )
    trigrams = regexp_extract_all(
        "text", lit(r"\b[A-Za-z][a-z]*+ [a-z]++ [a-z]++\b"), 0
    )
    phrases = _sample_texts(docs, max_documents).select(
        explode(trigrams).alias("phrase")
    )
    phrases = phrases.union(ids.select(concat_ws(" ", *sampled_words)))
    values = explode(
        array(_generate_identifier(col("phrase")), _generate_filler(col("phrase")))
    )
    negative_samples = phrases.select(
        values.alias("value"), lit(False).alias("is_random")
    )
    return negative_samples.union(ids.select(_random_string(col("id")), lit(True)))
