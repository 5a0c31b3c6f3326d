"""Small CSV review exports built by the tests. All content is made up for the tests."""

import csv
import io
import os
import random

HEADER = [
    "", "app_id", "app_name", "review_id", "language", "review", "timestamp_created", "timestamp_updated",
    "recommended", "votes_helpful", "votes_funny", "weighted_vote_score", "comment_count", "steam_purchase",
    "received_for_free", "written_during_early_access", "author.steamid", "author.num_games_owned",
    "author.num_reviews", "author.playtime_forever", "author.playtime_last_two_weeks",
    "author.playtime_at_review", "author.last_played",
]


def record(rid, rec="True", purchase="True", free="False", play="120", body="ok", width=23):
    fields = ["x"] * 23
    fields[0], fields[3], fields[5] = str(rid), str(1000 + rid), body
    fields[8], fields[13], fields[14], fields[21] = rec, purchase, free, play
    if width < 23:
        fields = fields[:width]
    else:
        fields = fields + ["x"] * (width - 23)
    return fields


def encode(rows):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(rows)
    return buf.getvalue()


# Edge cases: id -> (record fields, expected band through the positional job or reason).
EDGE_CASES = [
    (record(1, play="0"), "1_under1h"),
    (record(2, play="59.9"), "1_under1h"),
    (record(3, play="60"), "2_1to10h"),
    (record(4, play="600"), "3_10to100h"),
    (record(5, play="6000"), "4_over100h"),
    (record(6, body='a, "b"'), "2_1to10h"),
    (record(7, body="a\n\nb"), "2_1to10h"),
    (record(8, rec="true"), "bad_outcome"),
    (record(9, free=""), "bad_exposure"),
    (record(10, purchase="n/a"), "2_1to10h"),
    (record(11, play=""), "bad_number"),
    (record(12, play="abc"), "bad_number"),
    (record(13, play="-5"), "negative"),
    (record(14, play="-0.5"), "negative"),
    (record(15, play="NaN"), "bad_number"),
    (record(16, play="inf"), "bad_number"),
    (record(17, width=22), "short_row"),
    (record(18, width=24), "2_1to10h"),
    (record(19, body="y" * 200_000), "2_1to10h"),
]


def edge_case_text():
    """The header, records 1 to 19, and record 20 cut off inside its quoted body."""
    text = encode([HEADER] + [r for r, _ in EDGE_CASES])
    return text + '20,x,x,1020,x,"this body never ends\nand the file stops here\n'


def random_export(rng: random.Random, n_records: int, start_id: int, cut_off: bool) -> str:
    words = ["alpha", "beta,", 'say "hi"', "", "\n", "gamma\ndelta", "é", "漢字", ",,", '""']
    rows = [HEADER]
    for i in range(n_records):
        body = " ".join(rng.choice(words) for _ in range(rng.randint(0, 12)))
        width = rng.choice([23] * 18 + [22, 24])
        rows.append(record(start_id + i, rec=rng.choice(["True", "False", "true"]),
                           free=rng.choice(["True", "False", "False", ""]),
                           play=rng.choice(["0", "61", "600", "7000", "abc", "-5", " 12"]), body=body, width=width))
        if rng.random() < 0.03:
            rows.append(HEADER)
    text = encode(rows)
    if rng.random() < 0.3:
        text = text.replace("\n", "\n\n", 1)
    if cut_off:
        text += f'{start_id + n_records},x,x,1,x,"open body\nstill open\n'
    return text


def write_files(folder, texts):
    os.makedirs(folder, exist_ok=True)
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def csv_oracle(text):
    """Records of one file as a CSV module reads them: {first line: (n_lines, text, n_fields)}.

    The header (line 1) and blank lines are left out; a record still open at the end of
    the file has n_fields None.
    """
    csv.field_size_limit(1 << 30)
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    out = {}
    reader = csv.reader(io.StringIO(text))
    prev = 0
    while True:
        try:
            row = next(reader)
        except StopIteration:
            break
        start, prev = prev + 1, reader.line_num
        body = "\n".join(lines[start - 1:prev])
        if start == 1 or (row == [] and body == ""):
            continue
        out[start] = (prev - start + 1, body, len(row))
    # A record open at end of file: its quote count is odd.
    for start, (n, body, width) in list(out.items()):
        if body.count('"') % 2:
            out[start] = (n, body, None)
    return out
