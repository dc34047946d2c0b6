"""Write tables in their raw source formats with the standard library, independently of Spark."""

import bz2
import csv
from pathlib import Path

from tallyforge.sources.schemas import TABLES
from tallyforge.sources.social import RELATION_FILES
from tests.support import read_rows

RELATION_HEADERS = {
    "post_creators": ["Post.id", "Person.id"],
    "comment_creators": ["Comment.id", "Person.id"],
    "comment_replies": ["Comment.id", "Post.id"],
    "person_knows": ["Person.id", "Person.id"],
    "person_likes": ["Person.id", "Post.id", "creationDate"],
}


def write_csv(path, rows, header=None, **dialect):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    opener = bz2.open if str(path).endswith(".bz2") else open
    with opener(path, "wt", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, **{"lineterminator": "\n", **dialect})
        writer.writerows([header] if header else [])
        writer.writerows(row.values() for row in rows)
    return str(path)


def write_text(path, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(
        "".join(f"{row['raw_line'] or ''}\n" for row in rows), encoding="utf-8"
    )
    return str(path)


def trip_file(folder, data_dir, header=False):
    columns = TABLES["taxi_trips"].names if header else None
    return write_csv(folder / "trips.csv", read_rows(data_dir, "taxi_trips"), columns)


def flight_file(folder, data_dir):
    header = [name.upper() for name in TABLES["flights"].names]
    return write_csv(folder / "flights.csv", read_rows(data_dir, "flights"), header)


def price_file(folder, data_dir):
    header = [name.title() for name in TABLES["plan_prices"].names]
    rows = read_rows(data_dir, "plan_prices")
    return write_csv(folder / "prices.csv", rows, header, lineterminator="\r\n")


def write_wine_files(folder, data_dir):
    """Write the train and test CSV files, omitting the sample ID and split columns."""
    columns = TABLES["wines"].names[2:]
    header = ["pH" if name == "ph" else name.replace("_", " ") for name in columns]
    return [
        write_csv(
            folder / f"{split}.csv",
            ({c: row[c] for c in columns} for row in rows),
            header,
        )
        for split, rows in _iter_splits(data_dir, "wines")
    ]


def write_corpus_files(folder, data_dir):
    splits = _iter_splits(data_dir, "corpus_lines")
    return [write_text(folder / f"{split}.txt", rows) for split, rows in splits]


def write_line_file(folder, data_dir, dataset):
    return write_text(folder / f"{dataset}.txt", read_rows(data_dir, dataset))


def write_wiki_files(folder, data_dir):
    return [
        write_line_file(folder, data_dir, name)
        for name in ("wiki_lines", "category_lines")
    ]


def social_files(folder, data_dir):
    for relation, filename in RELATION_FILES.items():
        rows = read_rows(data_dir, relation)
        write_csv(folder / filename, rows, RELATION_HEADERS[relation], delimiter="|")
    return str(folder)


def read_report_lines(folder):
    """Read the lines of the single part file written by a job."""
    (part_file,) = Path(folder).glob("part-*")
    return part_file.read_text(encoding="utf-8").splitlines()


def _iter_splits(data_dir, dataset):
    rows = read_rows(data_dir, dataset)
    for split in ("train", "test"):
        yield split, [row for row in rows if row["split_name"] == split]
