"""Generate small random tables of edge-case data.

The tables include nulls in every nullable column, zero and negative ids, dangling foreign keys,
duplicates, cycles, unusual strings, and a hot key with a third of the rows. All data, including
emails and password hashes, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

TEXTS = (
    "",
    " ",
    "   ",
    "NULL",
    r"\N",
    'say "hi"',
    "back\\n",
    "a,b",
    "two\r\nlines",
    "\t",
    " padded ",
    "Кино 🎬",
    "é",
    "é",
    "plain",
    "x" * 200,
    "🙂" * 201,
    "y" * 256,
    "z" * 1024,
)
TIMES = (
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2018, 12, 31, 23, 59, 59),
    datetime(2019, 1, 1),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 6, 30, 23, 59, 59),
    datetime(2019, 7, 1),
    datetime(2019, 8, 1),
    datetime(2019, 9, 30, 6),
    datetime(2019, 9, 30, 17, 59, 59),
)
BIRTHDAY_TEXTS = (
    "7.3.1988 9:05",
    "07.03.1988 09:5",
    "29.2.2000 0:00",
    "29.2.2001 0:00",
    "31.02.1990 1:00",
    "1.10.2009 12:00",
    "1.10.2009 12:01",
    "1.10.2021 11:59",
    "2.4.2006 2:30",
    "1.1.2000 24:00",
    "1.1.2000 1:60",
    "1.1.0000 0:00",
    "5.10.1582 1:00",
    "1.1.88 1:00",
    "1.1.2000",
    "7/3/1988",
    "3/13/1988",
    "1988-03-07",
    "1988-3-7",
    " 7.3.1988 9:05",
    "7.3.1988 9:05\n",
    "٧.3.1988 9:05",
    "",
)
BIRTHDAYS = (
    date(1901, 1, 1),
    date(2000, 2, 29),
    date(2009, 9, 30),
    date(2009, 10, 1),
    date(2009, 10, 2),
    date(2019, 10, 1),
    date(2019, 10, 2),
    date(2031, 3, 9),
)
MONTHS = (
    "may",
    "MAY",
    "August",
    "may ",
    "may\n",
    "maybe",
    "aug",
    "late august",
    "auguſt",
    "june",
)
METADATA = (
    "{}",
    " [1, 2] ",
    "null",
    '{"a": 1, "a": 2}',
    "",
    "{'a': 1}",
    "[1,]",
    '{"a":',
    "1 2",
)
PRICES = (
    "12",
    " +007 ",
    "-3",
    "",
    "1.5",
    "1,50",
    "9 kg",
    "1e3",
    "\t4",
    "9223372036854775808",
)


class _RandomDataGenerator(random.Random):
    def pick(self, values, nulls=0.1):
        return None if self.random() < nulls else self.choice(values)

    def flag(self):
        return self.pick((False, False, False, True))

    def ids(self, count):
        """Return distinct ids, including zero, a negative value and one exceeding 32 bits."""
        return [1, 0, -7, 2**40, *range(2, count - 2)]

    def reference(self, ids):
        if self.random() < 1 / 3:
            return ids[0]
        return self.pick([*ids, 10**6, -(10**6)], nulls=0.05)

    def stamps(self):
        return {
            "created_at": self.pick(TIMES),
            "updated_at": self.pick(TIMES, nulls=0.4),
            "is_deleted": self.flag(),
        }

    def with_copies(self, rows):
        rows = [
            *rows,
            *self.choices(rows, k=len(rows) // 5),
            *[rows[0]] * (len(rows) // 2),
        ]
        return self.sample(rows, len(rows))


def _generate_people_tables(rng, user_ids):
    names = ("ann", "ANN", " ann", "Юля", "юля")
    emails = [f"{name}{n}@mail.example" for name in names for n in range(20)]
    users = [
        {
            "id": user_id,
            "firstname": rng.pick(TEXTS, nulls=0.3),
            "lastname": rng.pick(TEXTS[:12], nulls=0.3),
            "username": rng.pick(TEXTS[:17]),
            "email": rng.pick([*emails, "", ""]),
            "password_hash": rng.pick(("made-up", "")),
            "birthday_at": rng.pick(BIRTHDAY_TEXTS),
            "month_of_birth": rng.pick(MONTHS),
            **rng.stamps(),
        }
        for user_id in user_ids
    ]
    users[0].update(
        username="hub", email="hub@mail.example", password_hash="", is_deleted=False
    )
    profiles = [
        {
            "user_id": user_id,
            "gender": rng.pick(("m", "f", "M", "", "n/a")),
            "birthday": rng.pick(BIRTHDAYS),
            **{name: rng.pick(TEXTS) for name in ("country", "hometown", "bio")},
        }
        for user_id in (*user_ids[:-8], 10**6)
    ]
    statuses = ("approved",) * 8 + ("Approved", "approved ", "declined")
    chain_edges = [(a, b, "approved") for a, b in zip(user_ids[38:50], user_ids[39:51])]
    core_ids = user_ids[:40]
    disconnected_ids = user_ids[55:]
    core_edges = [
        (rng.reference(core_ids), rng.pick([*core_ids, 10**6]), rng.pick(statuses))
        for _ in range(200)
    ]
    disconnected_edges = [
        (rng.choice(disconnected_ids), rng.choice(disconnected_ids), "approved")
        for _ in range(12)
    ]
    requests = [
        {"initiator_user_id": a, "target_user_id": b, "status": status}
        for a, b, status in (*core_edges, *chain_edges, *disconnected_edges)
    ]
    messages = [
        {
            "id": message_id,
            "from_user_id": rng.reference(user_ids[:40]),
            "to_user_id": rng.reference(user_ids[:40]),
            "body": rng.pick(TEXTS[:5]),
            "created_at": rng.pick(TIMES),
        }
        for message_id in rng.ids(500)
    ]
    return {
        "users": users,
        "user_data": profiles,
        "friend_requests": rng.with_copies(requests),
        "messages": messages,
    }


def _content(rng, user_ids, channel_ids, video_ids, category_ids):
    names = [f"{name} {n}" for name in ("Канал", "канал", "news") for n in range(12)]
    channels = [
        {
            "id": channel_id,
            "user_id": rng.reference(user_ids[:20]),
            "channel_name": rng.pick(names),
            "description": rng.pick(TEXTS),
            "primary_language": rng.pick(
                ("en", "EN", "ru", "ja", "en ", "İt", "tr", "")
            ),
            **rng.stamps(),
        }
        for channel_id in channel_ids
    ]
    channels[0].update(user_id=user_ids[0], channel_name="hub", is_deleted=False)
    videos = [
        {
            "id": video_id,
            "channel_id": rng.reference(channel_ids),
            "video_name": rng.pick(TEXTS, nulls=0.05),
            "description": rng.pick(TEXTS, nulls=0.05),
            "uniq_id": rng.pick(TEXTS, nulls=0.05),
            "viewcount": rng.pick((-1, 0, 5, 77, 1200, 2**33), nulls=0.05),
            "video_length": rng.pick((-1, 0, 60, 16_777_215, 16_777_216), nulls=0.05),
            "likes_count": rng.pick(range(6)),
            "metadata": rng.pick(METADATA),
            "category_ids": rng.pick(
                [[rng.reference(category_ids) for _ in range(n)] for n in range(4)]
            ),
            **rng.stamps(),
        }
        for video_id in video_ids
    ]
    categories = [
        {"id": category_id, "category_name": rng.pick(TEXTS[:4]), **rng.stamps()}
        for category_id in category_ids
    ]
    return {"channels": channels, "videos": videos, "categories": categories}


def _generate_activity_tables(rng, user_ids, channel_ids, video_ids):
    calls = [
        {
            "call_id": call_id,
            "called_at": rng.choice(TIMES),
            "user_id": rng.reference(user_ids),
            "video_id": rng.reference(video_ids),
            "is_dislike": rng.flag(),
        }
        for call_id in range(-10, 900)
    ]
    comment_ids = rng.ids(160)
    parents = {
        n: rng.pick((rng.reference(comment_ids),), nulls=0.3) for n in comment_ids
    }
    parents.update({n: n - 1 for n in range(101, 140)})
    parents.update({1: None, 10: 10, 11: 12, 12: 13, 13: 11, 14: 13})
    comments = [
        {
            "id": comment_id,
            "user_id": rng.reference(user_ids),
            "video_id": rng.reference(video_ids),
            "comment_text": rng.pick(TEXTS),
            "parent_comment": parent,
            **rng.stamps(),
        }
        for comment_id, parent in parents.items()
    ]
    comment_likes = [
        {
            "user_id": rng.reference(user_ids),
            "comment_id": rng.reference(comment_ids),
            "is_dislike": rng.flag(),
        }
        for _ in range(500)
    ]
    subscriptions = [
        {
            "user_id": rng.reference(user_ids[:30]),
            "channel_id": rng.reference(channel_ids),
            "created_at": rng.pick(TIMES),
            "is_unsubbed": rng.flag(),
            "unsubbed_at": rng.pick(TIMES, nulls=0.4),
        }
        for _ in range(700)
    ]
    return {
        "like_calls": rng.with_copies(calls),
        "video_comments": comments,
        "comment_likes": rng.with_copies(comment_likes),
        "channel_subscriptions": rng.with_copies(subscriptions),
    }


def _generate_shop_tables(rng, category_ids):
    versions = [
        {
            "name": rng.pick(TEXTS, nulls=0.3),
            "description": rng.pick(TEXTS, nulls=0.3),
            "price": rng.pick(PRICES),
            "category_id": rng.reference(category_ids),
            "stock_value": rng.pick((-2, 0, 0, 1, 30, 500)),
        }
        for _ in range(80)
    ]
    products = [
        {
            "seq": seq,
            "statement_id": rng.reference(range(120)) or 0,
            "received_at": datetime(2019, 9, 1) + timedelta(hours=rng.randrange(500)),
            "id": rng.pick((rng.reference(rng.ids(40)),), nulls=0.2),
            "value_for_multiplication": rng.pick((-3, -1, 0, 1, 1, 1, 2, 12)),
            **rng.choice((versions[0], rng.choice(versions))),
        }
        for seq in rng.sample(range(-50, 1000), 300)
    ]
    customer_ids = rng.ids(25)
    orders = [
        {
            "o_orderkey": order_id,
            "o_custkey": rng.reference(customer_ids[:18]),
            "o_orderstatus": rng.pick(("F", "P", "O", "f", "F ")),
            "o_orderdate": rng.pick(TIMES),
        }
        for order_id in rng.ids(300)
    ]
    customers = [
        {"c_custkey": customer_id, "c_name": rng.pick(TEXTS)}
        for customer_id in customer_ids
    ]
    return {"products": products, "orders": orders, "customer": customers}


def _generate_request_tables(rng, user_ids, category_ids):
    calls = [
        {
            "call_id": call_id,
            "called_at": rng.choice(TIMES),
            "user_id": rng.reference(user_ids),
            "comment_id": rng.reference(rng.ids(160)),
            "is_dislike": rng.flag(),
        }
        for call_id in range(-10, 400)
    ]
    changes = [
        {
            "seq": seq,
            "statement_id": rng.randrange(30),
            "old_id": rng.reference(category_ids),
            "new_id": rng.pick((*category_ids[:3], *range(100, 130))),
        }
        for seq in rng.sample(range(-5, 100), 40)
    ]
    return {
        "comment_like_calls": rng.with_copies(calls),
        "category_id_changes": changes,
    }


def _generate_flight_tables(rng):
    labels = (
        "omsk",
        "OMSK",
        "omsk ",
        "kazan",
        "\u212aazan",
        "орёл",
        "ОРЁЛ",
        "",
        "x" * 100 + " ",
    )
    labels += tuple(f"Town {number}" for number in range(30))
    cities = [
        {
            "seq": seq,
            "label": rng.pick(labels),
            "name": rng.pick(TEXTS[:16]),
            "is_deleted": is_deleted,
        }
        for seq, is_deleted in zip(rng.ids(45), (True, False, True, None, True) * 9)
    ]
    endpoints = (*labels[:12], *(label.upper() for label in labels[:24]), "nowhere")
    flights = [
        {
            "id": flight_id,
            "from_label": rng.pick(endpoints + endpoints[:1] * 18),
            "to_label": rng.pick(endpoints),
        }
        for flight_id in rng.ids(200)
    ]
    return {"cities": cities, "flights": flights}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    user_ids, channel_ids, video_ids, category_ids = map(rng.ids, (80, 24, 70, 10))
    return {
        **_generate_people_tables(rng, user_ids),
        **_content(rng, user_ids, channel_ids, video_ids, category_ids),
        **_generate_activity_tables(rng, user_ids, channel_ids, video_ids),
        **_generate_shop_tables(rng, category_ids),
        **_generate_request_tables(rng, user_ids, category_ids),
        **_generate_flight_tables(rng),
    }
