"""Typed schemas of the four catalogue tables and the layout of their TSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING_LIST = ArrayType(StringType())

TITLE_BASICS = StructType(
    [
        StructField("tconst", StringType(), False),
        StructField("titleType", StringType()),
        StructField("primaryTitle", StringType()),
        StructField("originalTitle", StringType()),
        StructField("isAdult", IntegerType(), False),
        StructField("startYear", IntegerType()),
        StructField("endYear", IntegerType()),
        StructField("runtimeMinutes", IntegerType()),
        StructField("genres", STRING_LIST),
    ]
)

TITLE_RATINGS = StructType(
    [
        StructField("tconst", StringType(), False),
        StructField("averageRating", FloatType(), False),
        StructField("numVotes", IntegerType(), False),
    ]
)

TITLE_CREW = StructType(
    [
        StructField("tconst", StringType(), False),
        StructField("directors", STRING_LIST),
        StructField("writers", STRING_LIST),
    ]
)

NAME_BASICS = StructType(
    [
        StructField("nconst", StringType(), False),
        StructField("primaryName", StringType()),
        StructField("birthYear", IntegerType()),
        StructField("deathYear", IntegerType()),
        StructField("primaryProfession", STRING_LIST),
        StructField("knownForTitles", STRING_LIST),
    ]
)

TSV_LINES = StructType(
    [
        StructField("file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)


@dataclass(frozen=True)
class TsvFile:
    """How one delivered file maps onto its typed table.

    ``required`` fields may not be the null marker; numeric fields must parse.
    Fields are matched by position: the file has no header and no quoting.
    """

    file: str
    table: str
    schema: StructType
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def field_count(self) -> int:
        return len(self.schema.fields)


TSV_FILES: dict[str, TsvFile] = {
    spec.file: spec
    for spec in (
        TsvFile("title.basics.tsv", "title_basics", TITLE_BASICS, ("tconst", "isAdult")),
        TsvFile(
            "title.ratings.tsv",
            "title_ratings",
            TITLE_RATINGS,
            ("tconst", "averageRating", "numVotes"),
        ),
        TsvFile("title.crew.tsv", "title_crew", TITLE_CREW, ("tconst",)),
        TsvFile("name.basics.tsv", "name_basics", NAME_BASICS, ("nconst",)),
    )
}

TABLE_SCHEMAS: dict[str, StructType] = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_crew": TITLE_CREW,
    "name_basics": NAME_BASICS,
}


def spec_for_table(table: str) -> TsvFile:
    for spec in TSV_FILES.values():
        if spec.table == table:
            return spec
    raise KeyError(table)
