"""De-identification of a whole dataset with shared, consistent mappings.

Fake values derive from a salted hash of each key, so every table, rerun and partitioning agrees.
Identities are replaced by whole-value joins against the mappings; a name or email that matches no
known user is redacted rather than left in place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.hashing import key_hash, pick, unit_interval
from fieldaudit.functions.text import clean_email, reorder_last_first
from fieldaudit.operators.joins import mapping
from fieldaudit.sources.tables import Tables

# What stands in place of a name or email that belongs to no known user.
REDACTED = ""
IDENTITY_COLUMNS = ("full_name", "email", "reported_by", "reported_by_email", "created_by", "created_by_email", "modified_by", "collaborators")
# Syllables for generated names; names are built from two or three of them.
SYLLABLES = ["ba", "co", "da", "fe", "gi", "ho", "ju", "ka", "lo", "mi", "ne", "po", "qui", "ra", "si", "tu",
             "va", "wo", "xa", "ye", "zo", "bri", "cla", "dro"]
SITE_WORDS = ["Maple", "Cedar", "Birch", "Willow", "Prairie", "River", "Lake", "Summit", "Harbor", "Meadow",
              "Oak", "Pine", "Valley", "Ridge", "Grove", "Spring", "Sunset", "Liberty", "Union", "Heritage"]
OTHER_KINDS = ["Community Center", "Food Pantry", "Library", "Market", "Family Center", "Housing Complex",
               "Recreation Center", "Clinic"]
STREET_KINDS = ["St", "Ave", "Rd", "Blvd", "Ln", "Dr"]
SCHOOL_SETTING = "Schools (K-12, elementary, middle, and high)"
# Coordinates are placed inside this latitude and longitude box.
LAT_RANGE = (37.720129, 41.92947)
LON_RANGE = (-91.407676, -87.591379)


def _word(salt: str, key, purpose: str, n: int) -> F.Column:
    parts = [pick(SYLLABLES, salt, key, f"{purpose}{i}") for i in range(n)]
    w = F.concat(*parts)
    return F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 100))


def pseudonymize_users(users: DataFrame, salt: str) -> DataFrame:
    """Old-to-new user mapping: fake first/last/full name, email (unique, original domain, local part
    starting with the fake first name) and username (the email's local part)."""
    first = _word(salt, "user_id", "first", 2)
    last = _word(salt, "user_id", "last", 3)
    base = users.select("user_id", "full_name", "email", first.alias("fake_first"), last.alias("fake_last"))
    originals = users.select(F.col("full_name").alias("__orig")).distinct()
    # A generated name that happens to equal a real one gets a longer last name.
    checked = base.join(originals, F.concat_ws(" ", "fake_first", "fake_last") == F.col("__orig"), "left").withColumn(
        "fake_last", F.when(F.col("__orig").isNotNull(), F.concat("fake_last", F.lit("ov"))).otherwise(F.col("fake_last")))
    local = F.concat(F.lower("fake_first"), F.lit("."), F.lower("fake_last"), F.col("user_id").cast("string"))
    domain = F.substring_index("email", "@", -1)
    return checked.select(
        "user_id", "fake_first", "fake_last",
        F.concat_ws(" ", "fake_first", "fake_last").alias("fake_full_name"),
        F.lower(F.concat(local, F.lit("@"), domain)).alias("fake_email"),
        F.lower(local).alias("fake_username"),
        F.col("full_name").alias("old_full_name"), F.col("email").alias("old_email"),
    )


def site_class(setting: str = "setting", name: str = "site_name") -> F.Column:
    school = F.coalesce(F.col(setting) == SCHOOL_SETTING, F.lit(False))
    district = school & F.coalesce(F.col(name).contains("District"), F.lit(False))
    return F.when(district, F.lit("district")).when(school, F.lit("school")).otherwise(F.lit("other"))


def pseudonymize_sites(sites: DataFrame, salt: str) -> DataFrame:
    """Per site: its class, a fake name fitting the class, a fake street address and coordinates in
    the bounding box, all derived from the salt and the site id."""
    w1 = pick(SITE_WORDS, salt, "site_id", "w1")
    w2 = pick(SITE_WORDS, salt, "site_id", "w2")
    cls = site_class()
    name = (F.when(cls == "district", F.concat_ws(" ", w1, F.lit("District")))
            .when(cls == "school", F.concat_ws(" ", w1, w2, F.lit("School")))
            .otherwise(F.concat_ws(" ", w1, pick(OTHER_KINDS, salt, "site_id", "kind"))))
    number = (key_hash(salt, "site_id", "num") % F.lit(9899) + F.lit(100)).cast("string")
    address = F.concat_ws(" ", number, pick(SITE_WORDS, salt, "site_id", "street"), pick(STREET_KINDS, salt, "site_id", "sk"))
    lat = F.lit(LAT_RANGE[0]) + unit_interval(salt, "site_id", "lat") * F.lit(LAT_RANGE[1] - LAT_RANGE[0])
    lon = F.lit(LON_RANGE[0]) + unit_interval(salt, "site_id", "lon") * F.lit(LON_RANGE[1] - LON_RANGE[0])
    return sites.select("site_id", cls.alias("site_class"), name.alias("fake_name"), address.alias("fake_address"),
                        F.least(F.greatest(lat, F.lit(LAT_RANGE[0])), F.lit(LAT_RANGE[1])).alias("fake_latitude"),
                        F.least(F.greatest(lon, F.lit(LON_RANGE[0])), F.lit(LON_RANGE[1])).alias("fake_longitude"))


def mask_text(df: DataFrame, table_label: str, id_col: str, col: str, title: str | None = None) -> DataFrame:
    """Replace free text with '<table> <row id> <column title>' on every row, nulls included."""
    title = title if title is not None else col.replace("_", " ").title()
    return df.withColumn(col, F.concat_ws(" ", F.lit(table_label), F.col(id_col).cast("string"), F.lit(title)))


def mask_metrics(df: DataFrame, cols: tuple[str, ...], id_col: str, salt: str, observed: DataFrame | None = None) -> DataFrame:
    """Replace every value of the columns (nulls too) with an integer in the column's observed [min, max],
    derived from the salt and the row id; an all-null column stays null.

    The bounds of all columns are one aggregate evaluated as a subquery, not a join or a driver loop. They are those of
    ``observed``, if given: the table that ``df`` was joined from.
    """
    if not cols:
        return df
    bounds = (df if observed is None else observed).select(F.struct(*[f(c).alias(f"{name}_{c}") for c in cols for name, f in (("lo", F.min), ("hi", F.max))]).alias("b")).scalar()
    out = df.withColumn("__b", bounds)
    lo, hi = (lambda c: F.col("__b")[f"lo_{c}"]), (lambda c: F.col("__b")[f"hi_{c}"])
    new = {c: (lo(c) + key_hash(salt, id_col, f"metric:{c}") % (hi(c) - lo(c) + F.lit(1))).cast(df.schema[c].dataType) for c in cols}
    return out.withColumns(new).drop("__b")


def mask_metric(df: DataFrame, col: str, id_col: str, salt: str) -> DataFrame:
    return mask_metrics(df, (col,), id_col, salt)


def first_user(mapping: DataFrame, old: str, new: str) -> DataFrame:
    """``__old`` to ``__new``, one row per old value: that of the smallest ``user_id`` if several users share it."""
    return mapping.filter(F.col(old).isNotNull()).groupBy(F.col(old).alias("__old")).agg(F.min_by(new, "user_id").alias("__new"))


def with_users(df: DataFrame, name, email, users_map: DataFrame) -> DataFrame:
    """Add the masked users that a row's name and email belong to, as ``__by_name`` and ``__by_email``."""
    fake = F.struct("user_id", "fake_first", "fake_last", "fake_full_name", "fake_email", "fake_username")
    people = users_map.withColumn("fake", fake).withColumn("old_email", clean_email("old_email"))
    by_email = first_user(people, "old_email", "fake").select(F.col("__old").alias("__e"), F.col("__new").alias("__by_email"))
    by_name = first_user(people, "old_full_name", "fake").select(F.col("__old").alias("__n"), F.col("__new").alias("__by_name"))
    return df.join(by_email, clean_email(email) == F.col("__e"), "left").join(by_name, name == F.col("__n"), "left")


def replace_owner(df: DataFrame, name_col: str, email_col: str, users_map: DataFrame) -> DataFrame:
    """Replace a record's owner name and email by those of one user: the email's, else the name's.

    A value that belongs to no known user is redacted; nulls stay null.
    """
    out = with_users(df, F.col(name_col), F.col(email_col), users_map)
    user = F.coalesce("__by_email", "__by_name")
    masked = lambda col, known, value: F.when(F.col(col).isNotNull(), F.when(F.col(known).isNotNull(), user[value]).otherwise(REDACTED)).alias(col)
    new = {name_col: masked(name_col, "__by_name", "fake_full_name"), email_col: masked(email_col, "__by_email", "fake_email")}
    return out.select(*[new.get(c, F.col(c)) for c in df.columns])


def mask_roster(roster: DataFrame, users_map: DataFrame) -> DataFrame:
    """Staff rows with the fake name ('Last, First'), email and user name of the person's account; others are redacted."""
    out = with_users(roster, reorder_last_first("name"), F.col("email"), users_map)
    user = F.coalesce("__by_email", "__by_name")
    masked = lambda col, value: F.when(F.col(col).isNotNull(), F.coalesce(value, F.lit(REDACTED))).alias(col)
    new = {"name": masked("name", F.concat(user["fake_last"], F.lit(", "), user["fake_first"])),
           "email": masked("email", F.col("__by_email.fake_email")), "netid": masked("netid", user["fake_username"])}
    return out.select(*[new.get(c, F.col(c)) for c in roster.columns])


def mask_members(coalitions: DataFrame, fake_sites: DataFrame) -> DataFrame:
    """Give coalition members neutral names and the fake names of their sites; order and all other fields stay."""
    sites = fake_sites.select(F.col("site_id").alias("__sid"), "fake_name")
    one = coalitions.select("coalition_id", F.posexplode("members").alias("__pos", "__m"))
    masked = one.join(sites, F.col("__m.site_id") == F.col("__sid"), "left").withColumn(
        "__m", F.col("__m").withField("name", F.concat(F.lit("Member "), F.coalesce(F.col("__m.member_id").cast("string"), F.lit("")))).withField("site_name", F.col("fake_name")))
    lists = masked.groupBy("coalition_id").agg(F.array_sort(F.collect_list(F.struct("__pos", "__m"))).alias("__l"))
    out = coalitions.join(lists, "coalition_id", "left")
    members = F.when(F.size("members") > 0, F.transform("__l", lambda x: x["__m"])).otherwise(F.col("members"))
    return out.withColumn("members", members).select(*coalitions.columns)


def replace_values(df: DataFrame, col: str, mapping: DataFrame, old: str, new: str, redact: bool = True) -> DataFrame:
    """Replace whole values of ``col`` through ``mapping`` (old -> new); an unmatched non-null value
    is redacted. Parentheses around names are removed before matching."""
    m = first_user(mapping, old, new)
    key = F.trim(F.regexp_replace(F.col(col), r"[()]", ""))
    out = df.withColumn("__key", key).join(m, F.col("__key") == F.col("__old"), "left")
    value = F.when(F.col(col).isNull(), F.lit(None)).when(F.col("__new").isNotNull(), F.col("__new"))
    value = value.otherwise(F.lit(REDACTED) if redact else F.col(col))
    return out.withColumn(col, value.cast("string")).drop("__key", "__old", "__new")


def replace_list(df: DataFrame, col: str, id_cols: list[str], mapping: DataFrame, old: str, new: str) -> DataFrame:
    """Replace each entry of an array column through ``mapping``, keeping entry order; unknown
    entries are redacted. Entries are exploded with their position, joined, and re-assembled per row."""
    m = first_user(mapping, old, new)
    id_cols = [*id_cols, col]
    ids = df.select(*id_cols, F.posexplode(col).alias("__pos", "__v"))
    mapped = ids.join(m, F.col("__v") == F.col("__old"), "left").select(
        *id_cols, "__pos", F.when(F.col("__v").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("__new"), F.lit(REDACTED))).alias("__v"))
    lists = mapped.groupBy(*id_cols).agg(F.array_sort(F.collect_set(F.struct("__pos", "__v"))).alias("__l")).select(
        *id_cols, F.transform("__l", lambda x: x["__v"]).alias("__masked"))
    out = df.join(lists, id_cols, "left")
    return out.withColumn(col, F.when(F.col(col).isNull(), F.col(col)).otherwise(
        F.coalesce(F.col("__masked"), F.array().cast("array<string>")))).drop("__masked")


def propagate_site_names(records: DataFrame, fake_sites: DataFrame, id_col: str = "site_id",
                         name_col: str = "site_name") -> DataFrame:
    """Replace a copied site name, and ``site_address`` if there, by those of the masked site; no match gives null.
    Column order and row count are unchanged."""
    f = fake_sites.select(F.col("site_id").alias("__sid"), F.col("fake_name").alias("__fake"), F.col("fake_address").alias("__address"))
    new = {name_col: F.col("__fake").alias(name_col), "site_address": F.col("__address").alias("site_address")}
    out = records.join(f, records[id_col] == F.col("__sid"), "left")
    return out.select(*[new.get(c, F.col(c)) for c in records.columns])


@dataclass(frozen=True)
class Mask:
    """A change of the columns ``changes`` that depends on a row's id and the columns ``reads`` alone."""

    reads: tuple[str, ...]
    changes: tuple[str, ...]
    apply: Callable[[DataFrame], DataFrame]


def apply_masks(df: DataFrame, id_col: str, masks: list[Mask]) -> DataFrame:
    """``df`` with all ``masks`` applied; columns, their order and the number of rows stay.

    A mask looks its values up by joins that each shuffle the rows they get. So that whole rows move only once, each of
    several masks gets just the columns it needs, and all results then meet the rows by the same key.
    """
    if len(masks) < 2:
        return masks[0].apply(df) if masks else df
    # The id, and for rows that share one a hash of all that masks read. Hashes pass over nulls, so these are told beside.
    read = list(dict.fromkeys(c for mask in masks for c in mask.reads))
    entries = [F.transform(c, F.isnull) for c in read if df.schema[c].dataType.typeName() == "array"]
    keyed = df.withColumn("__row", F.struct(id_col, F.xxhash64(*read, *map(F.isnull, read), *entries)))
    parts = [mask.apply(keyed.select("__row", *dict.fromkeys([id_col, *mask.reads, *mask.changes]))).select("__row", *mask.changes) for mask in masks]
    new = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    changed = new.columns[1:]
    new = new.repartition("__row").groupBy("__row").agg(*[F.max(c).alias(f"__new_{c}") for c in changed])
    return keyed.join(new, "__row", "left").select(*[F.col(f"__new_{c}").alias(c) if c in changed else F.col(c) for c in df.columns])


@dataclass(frozen=True)
class MaskPolicy:
    """Columns of one table to mask, by kind."""

    id_col: str
    label: str
    user_names: tuple[str, ...] = ()
    user_emails: tuple[str, ...] = ()
    user_lists: tuple[str, ...] = ("collaborators",)
    site_names: tuple[str, ...] = ("site_name",)
    texts: tuple[str, ...] = ()
    metrics: tuple[str, ...] = ()
    drop: tuple[str, ...] = field(default_factory=tuple)


AUDIT_NAMES = ("reported_by",)
AUDIT_EMAILS = ("reported_by_email",)
POLICIES: dict[str, MaskPolicy] = {
    "program_activities": MaskPolicy("program_id", "Program Activities", AUDIT_NAMES, AUDIT_EMAILS,
                                     texts=("name", "comments"),
                                     metrics=("participants_total", "participants_race_amerind", "participants_race_asian", "participants_race_black",
                                              "participants_race_hawpac", "participants_race_white", "participants_hispanic", "participants_non_hispanic")),
    "indirect_activities": MaskPolicy("activity_id", "Indirect Activities", AUDIT_NAMES, AUDIT_EMAILS,
                                      site_names=(), texts=("title",)),
    "channels": MaskPolicy("channel_id", "Intervention Channels", user_lists=(), texts=("activity", "description"),
                           metrics=("reach", "newly_reached")),
    "coalitions": MaskPolicy("coalition_id", "Coalitions", AUDIT_NAMES, AUDIT_EMAILS, site_names=(),
                             texts=("coalition_name", "action_plan_name"), metrics=("number_of_members",)),
    "partnerships": MaskPolicy("partnership_id", "Partnerships", AUDIT_NAMES, AUDIT_EMAILS,
                               texts=("partnership_name", "action_plan_name")),
    "pse_activities": MaskPolicy("pse_id", "PSE Site Activities", AUDIT_NAMES, AUDIT_EMAILS, texts=("name",), metrics=("total_reach",)),
    "survey_responses": MaskPolicy("response_id", "Coalition Survey", (), AUDIT_EMAILS, user_lists=(), site_names=(),
                                   texts=("program_name", "coalition_name")),
    "sessions": MaskPolicy("session_id", "Sessions", user_lists=(), site_names=(), metrics=("num_participants",)),
}


def mask_table(df: DataFrame, policy: MaskPolicy, users_map: DataFrame, fake_sites: DataFrame, salt: str) -> DataFrame:
    masks = []
    if policy.user_names and policy.user_emails:
        owner = (policy.user_names[0], policy.user_emails[0])
        masks.append(Mask(owner, owner, lambda x: replace_owner(x, *owner, users_map)))
    for c in policy.user_names if not policy.user_emails else ():
        masks.append(Mask((c,), (c,), lambda x, c=c: replace_values(x, c, users_map, "old_full_name", "fake_full_name")))
    for c in policy.user_emails if not policy.user_names else ():
        m = users_map.select("user_id", F.lower(F.trim("old_email")).alias("old_email"), "fake_email")
        masks.append(Mask((c,), (c,), lambda x, c=c, m=m: replace_values(x.withColumn(c, F.lower(F.trim(c))), c, m, "old_email", "fake_email")))
    for c in policy.user_lists:
        masks.append(Mask((c,), (c,), lambda x, c=c: replace_list(x, c, [policy.id_col], users_map, "old_full_name", "fake_full_name")))
    for c in policy.site_names:
        copied = (c, *(a for a in ("site_address",) if a in df.columns))
        masks.append(Mask(("site_id",), copied, lambda x, c=c: propagate_site_names(x, fake_sites, "site_id", c)))
    out = apply_masks(df, policy.id_col, masks)
    out = mask_metrics(out, policy.metrics, policy.id_col, salt, observed=df)
    for c in policy.texts:
        out = mask_text(out, policy.label, policy.id_col, c)
    if "members" in df.columns:
        out = mask_members(out, fake_sites)
    return out.drop(*policy.drop).select(*[c for c in df.columns if c not in policy.drop])


def mask_sites(sites: DataFrame, fake_sites: DataFrame, users_map: DataFrame) -> DataFrame:
    """Sites with fake names, addresses and coordinates, parent names from the parent's fake name,
    creators replaced, and contact fields blanked."""
    own = {"site_name": "fake_name", "address": "fake_address", "latitude": "fake_latitude", "longitude": "fake_longitude"}
    f = fake_sites.select(F.col("site_id").alias("__sid"), *own.values())
    parent = fake_sites.select(F.col("site_id").alias("__pid"), F.col("fake_name").alias("__pname"))
    creator = ("created_by", "created_by_email")

    def places(x: DataFrame) -> DataFrame:
        x = x.join(f, F.col("site_id") == F.col("__sid"), "left").join(parent, F.col("parent_site_id") == F.col("__pid"), "left")
        return x.withColumns({c: F.col(new) for c, new in own.items()} | {"parent_site_name": F.col("__pname")})

    def people(x: DataFrame) -> DataFrame:
        return replace_values(replace_owner(x, *creator, users_map), "modified_by", users_map, "old_full_name", "fake_full_name")

    out = apply_masks(sites, "site_id", [Mask(("site_id", "parent_site_id"), (*own, "parent_site_name"), places),
                                         Mask((*creator, "modified_by"), (*creator, "modified_by"), people)])
    return out.withColumns({c: F.lit(None).cast("string") for c in ("contact_name", "contact_email", "contact_phone")}).select(*sites.columns)


def _shared(df: DataFrame) -> DataFrame:
    """A mapping every masked table joins, written once to the session's checkpoint folder (the
    cluster's shared ``spark.checkpoint.dir``) so the tables read it instead of re-deriving it, and
    lost executors recompute nothing before it. Without a checkpoint folder it stays lazy."""
    from fieldaudit.session import checkpoint_dir
    if not checkpoint_dir(df.sparkSession):
        return df
    df.sparkSession.sparkContext.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def deidentify_dataset(t, salt: str, more: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Every table masked with one policy and the shared user and site mappings.

    ``more`` names further tables, each with the table whose layout and policy it shares."""
    users_map = mapping(_shared(pseudonymize_users(t.users, salt)))
    fake_sites = mapping(_shared(pseudonymize_sites(t.sites, salt)))
    policies = POLICIES | {name: POLICIES[like] for name, like in (more or {}).items()}
    out = {name: mask_table(t.table(name), pol, users_map, fake_sites, salt) for name, pol in policies.items()}
    out["sites"] = mask_sites(t.sites, fake_sites, users_map)
    out["users"] = t.users.join(users_map.select("user_id", "fake_full_name", "fake_email", "fake_username"), "user_id", "left") \
        .withColumns({"full_name": F.col("fake_full_name"), "email": F.col("fake_email"), "username": F.col("fake_username")}) \
        .select(*t.users.columns)
    out["staff_roster"] = mask_roster(t.staff_roster, users_map)
    out["county_units"] = t.county_units
    return out


def write_masked(t, out_root: str, salt: str, more: dict[str, str] | None = None) -> list[str]:
    """Write the masked copy of every table to ``<out_root>/<table>.parquet``, the layout of an export folder; gives the names."""
    from fieldaudit.sources.sinks import write_table
    masked = deidentify_dataset(t, salt, more)
    for name, df in masked.items():
        write_table(df, f"{out_root}/{name}.parquet")
    return list(masked)


def _identities(t, names: list[str]) -> DataFrame:
    """Distinct values of all identity columns with their number of uses: ``table_name``, ``column_name``, ``value``, ``n``.

    Columns without a value give one row with a null value."""
    out = None
    for name in names:
        df = t.table(name)
        cells = [F.struct(F.lit(c).alias("column_name"), (F.col(c) if c == "collaborators" else F.array(c)).alias("values"))
                 for c in IDENTITY_COLUMNS if c in df.columns]
        if cells:
            rows = df.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))).select("table_name", "column_name", F.explode_outer("values").alias("value"))
            out = rows if out is None else out.unionByName(rows)
    return out.groupBy("table_name", "column_name", "value").agg(F.count("value").alias("n"))


def masking_report(t, masked, names: list[str]) -> DataFrame:
    """Per table and identity column: values filled, those of known and unknown users, and real ones left in ``masked``."""
    users = mapping(t.users)
    name = users.select(F.col("full_name").alias("__n")).distinct()
    email = users.select(clean_email("email").alias("__e")).distinct()
    before = _identities(t, names).join(name, F.col("value") == F.col("__n"), "left").join(email, clean_email("value") == F.col("__e"), "left")
    known = F.col("__n").isNotNull() | F.col("__e").isNotNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    counts = before.groupBy("table_name", "column_name").agg(total(F.lit(True)).alias("filled"), total(known).alias("known"), total(~known).alias("unknown"))
    real = users.select(F.explode(F.array(clean_email("full_name"), clean_email("email"))).alias("__real")).filter("__real <> ''").distinct()
    left = _identities(masked, names).join(real, clean_email("value") == F.col("__real"), "left_semi")
    leaks = left.groupBy("table_name", "column_name").agg(F.sum("n").alias("leaks"))
    return counts.join(leaks, ["table_name", "column_name"], "left").withColumn("leaks", F.coalesce("leaks", F.lit(0)).cast("bigint"))


def masked_export(t, out_root: str, salt: str) -> DataFrame:
    """Write masked copies of all tables, the earlier partnerships included, and report on what was written."""
    names = write_masked(t, out_root, salt, {"partnerships_previous": "partnerships"})
    return masking_report(t, Tables(t.spark, out_root), names)


def leak_report(t, masked: dict[str, DataFrame]) -> DataFrame:
    """Per masked table: rows, and rows whose owner email or owner name is still a real user's."""
    emails = t.users.select(F.lower(F.trim("email")).alias("__e")).distinct()
    names = t.users.select(F.col("full_name").alias("__n")).distinct()
    parts = []
    for name, df in masked.items():
        cols = df.columns
        if "reported_by_email" in cols or "reported_by" in cols:
            x = df
            if "reported_by_email" in cols:
                x = x.join(emails.withColumn("__le", F.lit(1)), F.col("reported_by_email") == F.col("__e"), "left")
            else:
                x = x.withColumn("__le", F.lit(None))
            if "reported_by" in cols:
                x = x.join(names.withColumn("__ln", F.lit(1)), F.col("reported_by") == F.col("__n"), "left")
            else:
                x = x.withColumn("__ln", F.lit(None))
            agg = x.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("__le").isNotNull() | F.col("__ln").isNotNull()).alias("identity_leaks"))
        else:
            agg = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(0).cast("bigint").alias("identity_leaks"))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
                                F.col("identity_leaks").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
