"""De-identification of small tables; all people and places are made up for the test."""

from pyspark.sql import functions as F

from fieldaudit.plans.masking import POLICIES, Mask, apply_masks, deidentify_dataset, mask_table, masked_export, propagate_site_names, pseudonymize_sites, pseudonymize_users, replace_list, replace_owner, write_masked
from fieldaudit.sources.schemas import SCHEMAS
from tests.frames import TS, frame, tables


def test_no_real_name_is_left_in_any_written_table(spark, tmp_path):
    users = [{"user_id": i, "username": f"zrealu{i}", "email": f"Zreal{i}@x.org", "full_name": "Zreal Person" if i < 3 else f"Zreal Other{i}", "is_active": 1} for i in (1, 2, 3)]
    audit = {"reported_by": "Zreal Person", "reported_by_email": " zreal2@X.org", "created": TS, "modified": TS, "collaborators": ["Zreal Other3", None, "Zreal Stranger"]}
    member = {"member_id": 5, "name": "Zreal Member", "type": "person", "site_id": 9, "site_name": "Zreal Pantry", "site_zip": "1"}
    t = tables(spark, users=users,
               sites=[{"site_id": 9, "site_name": "Zreal Pantry", "is_active": 1, "created": TS, "created_by": "Zreal Vendor", "modified_by": "Zreal Person",
                       "created_by_email": "zreal@vendor.org", "address": "Zreal St", "contact_name": "Zreal C", "contact_email": "zreal@c", "contact_phone": "zreal"}],
               coalitions=[{"coalition_id": 1, "coalition_name": "Zreal's", "action_plan_name": "Zreal", "number_of_members": 2, "members": [member, {**member, "member_id": None, "site_id": None}], **audit},
                           {"coalition_id": 2, "members": [], **audit}],
               partnerships=[{"partnership_id": 1, "fiscal_year": 2024, "partnership_name": "Zreal", "site_id": 9, "site_name": "Zreal Pantry", "site_address": "Zreal St", **audit}])
    write_masked(t, str(tmp_path), "salt")
    read = {name: spark.read.parquet(f"{tmp_path}/{name}.parquet").collect() for name in ("users", "sites", "coalitions", "partnerships")}
    assert {name: len(rows) for name, rows in read.items()} == {"users": 3, "sites": 1, "coalitions": 2, "partnerships": 1}
    assert "zreal" not in repr(read).lower()
    masked = {u.user_id: u for u in read["users"]}
    owner = read["partnerships"][0]
    assert (owner.reported_by, owner.reported_by_email) == (masked[2].full_name, masked[2].email)  # the email tells namesakes apart
    assert owner.collaborators == [masked[3].full_name, None, ""]
    first = next(c for c in read["coalitions"] if c.coalition_id == 1)
    assert [(m.member_id, m.site_name) for m in first.members] == [(5, read["sites"][0].site_name), (None, None)]


def test_masked_export_counts_known_and_unknown_identities(spark, tmp_path):
    user = lambda i, name, email: {"user_id": i, "username": email.split("@")[0], "email": email, "full_name": name, "is_active": 1}
    part = {"partnership_id": 1, "fiscal_year": 2024, "reported_by": "Ida Oak", "reported_by_email": " IDA@x.org", "created": TS, "modified": TS,
            "site_id": 4, "site_name": "Real", "site_address": "1 Real St", "collaborators": ["Ida Oak", None, "Nobody", "Bo Elm"]}
    t = tables(spark, users=[user(1, "Ida Oak", "ida@x.org"), user(2, "Bo Elm", "bo@x.org")],
               sites=[{"site_id": 4, "site_name": "Real", "address": "1 Real St", "is_active": 1, "created": TS}],
               staff_roster=[{"roster": "snap_ed", "name": "Oak, Ida", "email": "ida@x.org"}, {"roster": "former", "name": "Elm, Bo", "netid": "belm"}, {"roster": "partner", "name": "OPEN", "email": "no@x.org"}],
               partnerships=[part, {**part, "reported_by": "Nobody", "collaborators": None}])
    t = type(t).from_frames(spark, {**t._cache, "partnerships_previous": frame(spark, "partnerships", [part])})
    got = {(r.table_name, r.column_name): (r.filled, r.known, r.unknown, r.leaks) for r in masked_export(t, str(tmp_path), "salt").collect()}
    assert got["partnerships", "reported_by"] == (2, 1, 1, 0)
    assert got["partnerships", "reported_by_email"] == (2, 2, 0, 0)
    assert got["partnerships", "collaborators"] == (3, 2, 1, 0) == got["partnerships_previous", "collaborators"]
    assert got["staff_roster", "email"] == (2, 1, 1, 0) and got["sites", "modified_by"] == (0, 0, 0, 0)
    assert got["users", "full_name"] == (2, 2, 0, 0)
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}.parquet").collect()
    users, site = {u.user_id: u for u in read("users")}, read("sites")[0]
    last_first = lambda u: ", ".join(reversed(u.full_name.split(" ")))
    assert {(r.name, r.email, r.netid) for r in read("staff_roster")} == {(last_first(users[1]), users[1].email, None), (last_first(users[2]), None, users[2].username), ("", "", None)}
    rows = read("partnerships")
    assert {(p.site_name, p.site_address) for p in rows} == {(site.site_name, site.address)}
    assert [p.collaborators for p in rows if p.reported_by == ""] == [None]


def test_large_mappings_are_not_sent_through_the_driver(spark):
    many = {name: spark.range(20_001).select(*(F.col("id").cast(f.dataType).alias(f.name) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields))
            for name, key in (("users", "user_id"), ("sites", "site_id"))}
    masked = deidentify_dataset(tables(spark).replaced(**many), "salt")
    for name in ("channels", "survey_responses"):
        plan = masked[name]._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_masks_applied_apart_equal_masks_applied_to_whole_rows(spark):
    users = frame(spark, "users", [{"user_id": i, "full_name": f"N{i}", "email": f"e{i}@x.org"} for i in (1, 2)])
    people, places = pseudonymize_users(users, "salt"), pseudonymize_sites(frame(spark, "sites", [{"site_id": 4, "site_name": "S"}]), "salt")
    row = lambda i, name, email, listed, site: {"partnership_id": i, "reported_by": name, "reported_by_email": email, "collaborators": listed, "site_id": site, "site_name": "S", "partnership_unit": "7"}
    rows = [row(1, "N1", None, ["N1", None], 4), row(1, None, "N1", [None, "N1"], None), row(1, None, " E2@x.org", [], 4), row(1, None, None, None, 5), row(1, None, None, [], 5),
            row(2, "N2", "e1@x.org", ["N2", "N2"], 4), row(2, "N2", "e1@x.org", ["N2", "N2"], 4), row(None, "N2", "?", ["N1"], 4), row(None, "N1", "e2@x.org", None, None)]
    df, owner = frame(spark, "partnerships", rows), ("reported_by", "reported_by_email")
    masks = [Mask(owner, owner, lambda x: replace_owner(x, *owner, people)),
             Mask(("collaborators",), ("collaborators",), lambda x: replace_list(x, "collaborators", ["partnership_id"], people, "old_full_name", "fake_full_name")),
             Mask(("site_id",), ("site_name", "site_address"), lambda x: propagate_site_names(x, places))]
    whole = df
    for mask in masks:
        whole = mask.apply(whole)
    got = apply_masks(df, "partnership_id", masks)
    assert got.columns == df.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.select(*df.columns).collect()))


def test_whole_rows_are_shuffled_once(spark):
    t = tables(spark, partnerships=[{"partnership_id": 1}], users=[{"user_id": 1}], sites=[{"site_id": 1}])
    masked = mask_table(t.partnerships, POLICIES["partnerships"], pseudonymize_users(t.users, "salt"), pseudonymize_sites(t.sites, "salt"), "salt")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = masked._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved, todo = 0, [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while todo:
        node = todo.pop()
        moved += node.nodeName() == "Exchange" and "relationship_depth" in node.output().toString()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    assert moved == 1
