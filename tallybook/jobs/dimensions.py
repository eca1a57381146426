"""Report scaffolding: account scopes, headings, settings, labels and file names."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallybook.functions.labels import ARABIC, ENGLISH, LabelSet, document_label, line_description, type_rank
from tallybook.jobs.sql_parts import CURRENT
from tallybook.operators.credit_notes import reversal_eligibility as eligibility_operator
from tallybook.operators.drafts import attach_payments
from tallybook.plans.sections import account_headings
from tallybook.session import saved
from tallybook.sources.ledger import load_ledger
from tallybook.spec import ROLE_ACCOUNT_TYPE

ROLE_PARTNER_TYPE = {"customer": "customer", "supplier": "vendor"}
ROLE_DEFAULT_ACCOUNT = {"customer": "receivable_account_id", "supplier": "payable_account_id"}


def control_accounts(spark, path, roles=("customer", "supplier"), partner=None):
    """Account codes a report covers per role.

    Per role: the default accounts of partners of that type (or untyped),
    plus every account of the role's type that has a line, of the chosen
    partner if one is given.
    """
    led = load_ledger(spark, path)
    acc = led.dimension("accounts")
    partners = led.table("partners")
    lines = led.current("move_lines")
    if partner is not None:
        lines = lines.where(F.col("partner_id") == F.lit(partner))
    used = lines.select("account_id").distinct()
    out = None
    for role in roles:
        ptype = ROLE_PARTNER_TYPE[role]
        defaults = partners.where(
            (F.col("partner_type") == ptype) | F.col("partner_type").isNull()
        ).select(F.col(ROLE_DEFAULT_ACCOUNT[role]).alias("account_id"))
        typed = acc.where(F.col("internal_type") == ROLE_ACCOUNT_TYPE[role]).select(
            F.col("id").alias("account_id")
        )
        with_lines = typed.join(used, "account_id", "left_semi")
        ids = defaults.unionByName(with_lines).distinct()
        codes = ids.join(acc.select(F.col("id").alias("account_id"), "code"), "account_id").select(
            F.lit(role).alias("role"), "code"
        )
        out = codes if out is None else out.unionByName(codes)
    return out.distinct()


def payment_accounts(spark, path, roles=("customer", "supplier")):
    """Account codes draft payments may go to per role: partners' default accounts only."""
    led = load_ledger(spark, path)
    acc = led.dimension("accounts").select(F.col("id").alias("account_id"), "code")
    partners = led.table("partners")
    out = None
    for role in roles:
        ptype = ROLE_PARTNER_TYPE[role]
        ids = partners.where((F.col("partner_type") == ptype) | F.col("partner_type").isNull()).select(
            F.col(ROLE_DEFAULT_ACCOUNT[role]).alias("account_id")
        )
        codes = ids.join(acc, "account_id").select(F.lit(role).alias("role"), "code")
        out = codes if out is None else out.unionByName(codes)
    return out.distinct()


def account_labels(spark, path, companies=None):
    """One section heading per account code, listing the companies that use it."""
    return account_headings(load_ledger(spark, path), companies)


def report_settings_map(spark, path):
    """Per report request: a map of its settings, the latest entry of a code winning."""
    s = load_ledger(spark, path).table("report_settings").where(F.col("attr_code").isNotNull())
    latest = s.groupBy("header_id", "attr_code").agg(F.max_by("attr_value", "id").alias("attr_value"))
    return latest.groupBy("header_id").agg(
        F.map_from_entries(F.collect_list(F.struct("attr_code", "attr_value"))).alias("settings")
    )


def report_header(
    spark,
    path,
    companies=(1, 2),
    partner=900001,
    branches=(1, 2, 3),
    currency=None,
    partner_branches=(),
    analytic=(),
):
    """Names of the companies, partner and branches a request selects, for the heading.

    Currencies, partner branches and analytic accounts have no name table in
    the ledger, so their names are NULL. An empty branch selection means
    every branch.
    """
    spark_ = spark
    led = load_ledger(spark_, path)

    def picked(dimension, ids, table=None):
        sel = spark_.createDataFrame([(int(i),) for i in ids], "id long")
        if table is None:
            return sel.select(F.lit(dimension).alias("dimension"), "id", F.lit(None).cast("string").alias("name"))
        t = led.table(table).select("id", "name")
        return sel.join(t, "id", "left").select(F.lit(dimension).alias("dimension"), "id", "name")

    parts = [picked("company", companies, "companies")]
    if partner is not None:
        parts.append(picked("partner", [partner], "partners"))
    if branches:
        parts.append(picked("branch", branches, "branches"))
    else:
        parts.append(led.table("branches").select(F.lit("branch").alias("dimension"), "id", "name"))
    if currency is not None:
        parts.append(picked("currency", [currency]))
    if partner_branches:
        parts.append(picked("partner_branch", partner_branches))
    if analytic:
        parts.append(picked("analytic", analytic))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _line_labels(spark, path, labels: LabelSet, with_rank: bool):
    led = load_ledger(spark, path)
    lines = led.current("move_lines").where(F.col("partner_id").isNotNull())
    moves = led.current("moves").select(
        F.col("id").alias("_m_id"), F.col("name").alias("_doc"), F.col("type").alias("_type")
    )
    lines = lines.join(moves, lines["move_id"] == F.col("_m_id"), "left")
    lines = lines.select("id", "name", "ref", "payment_id", "_doc", "_type")
    j = attach_payments(led, saved(lines, "line_labels"))
    cols = [
        F.col("id").alias("source_id"),
        line_description(
            labels,
            F.col("name"),
            F.col("ref"),
            F.col("_type"),
            F.col("_doc"),
            F.col("payment_id"),
            F.col("payment_direction"),
            F.col("payment_name"),
        ).alias("ref"),
        document_label(labels, F.col("name"), F.col("_type"), F.col("payment_id"), F.col("payment_direction")).alias("type"),
    ]
    if with_rank:
        cols.append(type_rank(F.col("_type"), F.col("payment_id")).alias("type_seq"))
    return j.select(*cols)


def statement_line_labels(spark, path):
    """Description, document-type label and type rank of every partner line, in English."""
    return _line_labels(spark, path, ENGLISH, with_rank=True)


def statement_line_labels_arabic(spark, path):
    """Description and document-type label of every partner line, in the Arabic wording."""
    return _line_labels(spark, path, ARABIC, with_rank=False)


def invoice_attachment_names(spark, path, enabled=True):
    """File name under which each posted document's printed copy is stored."""
    m = load_ledger(spark, path).current("moves")
    base = F.coalesce(F.when(F.col("name") != "", F.col("name")), F.lit("INV"))
    name = F.concat(F.regexp_replace(base, "/", "_"), F.lit(".pdf"))
    if enabled:
        file_name = F.when(F.col("state") == "posted", name)
    else:
        file_name = F.lit(None).cast("string")
    return m.select(F.col("id").alias("move_id"), file_name.alias("file_name"))


def reversal_eligibility(spark, path):
    """Per document: may it be hidden from statements, may it be reversed."""
    return eligibility_operator(load_ledger(spark, path))


# ---------------------------------------------------------------------------
# The same results stated in SQL.

CONTROL_ACCOUNTS_SQL = f"""WITH {CURRENT},
used AS (SELECT DISTINCT account_id FROM cur_lines),
ids AS (
  SELECT 'customer' AS role, receivable_account_id AS account_id FROM partners WHERE partner_type = 'customer' OR partner_type IS NULL
  UNION SELECT 'customer', id FROM accounts WHERE internal_type = 'receivable' AND id IN (SELECT account_id FROM used)
  UNION SELECT 'supplier', payable_account_id FROM partners WHERE partner_type = 'vendor' OR partner_type IS NULL
  UNION SELECT 'supplier', id FROM accounts WHERE internal_type = 'payable' AND id IN (SELECT account_id FROM used))
SELECT DISTINCT ids.role, a.code FROM ids JOIN accounts a ON a.id = ids.account_id"""

PAYMENT_ACCOUNTS_SQL = """WITH ids AS (
  SELECT 'customer' AS role, receivable_account_id AS account_id FROM partners WHERE partner_type = 'customer' OR partner_type IS NULL
  UNION SELECT 'supplier', payable_account_id FROM partners WHERE partner_type = 'vendor' OR partner_type IS NULL)
SELECT DISTINCT ids.role, a.code FROM ids JOIN accounts a ON a.id = ids.account_id"""

ACCOUNT_LABELS_SQL = """WITH n AS (SELECT code, arg_min(name, id) AS name FROM accounts GROUP BY code),
c AS (SELECT DISTINCT a.code, co.name FROM accounts a JOIN companies co ON co.id = a.company_id),
cl AS (SELECT code, string_agg(name, ' , ' ORDER BY CAST(name AS BLOB)) AS names FROM c GROUP BY code)
SELECT n.code, '[ ' || n.code || ' ] ' || n.name || ' ( ' || cl.names || ' )' AS heading FROM n JOIN cl USING (code)"""

REPORT_SETTINGS_MAP_SQL = """WITH l AS (SELECT header_id, attr_code, attr_value AS v FROM report_settings
  WHERE attr_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY header_id, attr_code ORDER BY id DESC) = 1)
SELECT header_id, map_from_entries(list(struct_pack(k := attr_code, v := v))) AS settings FROM l GROUP BY header_id"""

REPORT_HEADER_SQL = """SELECT 'company' AS dimension, s.id, c.name FROM (VALUES (1), (2)) s(id) LEFT JOIN companies c ON c.id = s.id
UNION ALL SELECT 'partner', 900001, (SELECT name FROM partners WHERE id = 900001)
UNION ALL SELECT 'branch', s.id, b.name FROM (VALUES (1), (2), (3)) s(id) LEFT JOIN branches b ON b.id = s.id"""

_LABELS_FROM = f"""WITH {CURRENT}
SELECT l.id AS source_id, {{ref}} AS ref, {{type}} AS type{{rank}}
FROM cur_lines l LEFT JOIN cur_moves m ON m.id = l.move_id LEFT JOIN cur_payments pm ON pm.id = l.payment_id
WHERE l.partner_id IS NOT NULL"""


def _labels_sql(labels: LabelSet, rank: bool) -> str:
    from tallybook.jobs.statements import REF_CASE, TYPE_CASE, TYPE_SEQ_CASE

    def q(s: str) -> str:
        return s.replace("p.doc_type", "m.type").replace("p.doc_name", "m.name").replace("p.", "l.")

    return _LABELS_FROM.format(
        ref=q(REF_CASE.format(l=labels)),
        type=q(TYPE_CASE.format(l=labels)),
        rank=(", " + q(TYPE_SEQ_CASE) + " AS type_seq") if rank else "",
    )


STATEMENT_LINE_LABELS_SQL = _labels_sql(ENGLISH, True)
STATEMENT_LINE_LABELS_ARABIC_SQL = _labels_sql(ARABIC, False)

INVOICE_ATTACHMENT_NAMES_SQL = f"""WITH {CURRENT}
SELECT id AS move_id, CASE WHEN state = 'posted' THEN replace(COALESCE(NULLIF(name, ''), 'INV'), '/', '_') || '.pdf' END AS file_name
FROM cur_moves"""

REVERSAL_ELIGIBILITY_SQL = f"""WITH {CURRENT}
SELECT id AS move_id, (type = 'out_refund' AND reversed_entry_id IS NOT NULL) AS can_hide,
       type NOT IN ('out_refund', 'in_refund') AS can_reverse FROM cur_moves"""
