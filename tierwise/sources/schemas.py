"""Declared schemas of the nine operational tables and of the lead fact."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "leads": _schema(
        ("id", _L), ("storeid", _S), ("campaign", _L), ("productcode", _S),
        ("originaldate", _DATE), ("originaltime", _S), ("leadsold", _I),
        ("affiliateID", _L), ("subid3", _S)),
    "campaigns": _schema(("id", _L), ("costPerLead", _D)),
    "applicants": _schema(("leadID", _L), ("monthlyincome", _D), ("paymethod", _S)),
    "lead_sales": _schema(("leadID", _L), ("price", _D), ("soldDate", _TS)),
    "responses": _schema(("leadID", _L), ("Status", _S), ("LoanID", _L)),
    "loans": _schema(
        ("id", _L), ("fundedamount", _D), ("loantypeid", _I), ("status", _I),
        ("firstpaymentid", _L), ("approvedate", _TS), ("signaturetime", _TS)),
    "payment_schedule": _schema(("loanid", _L), ("paymentnumber", _I), ("paymentdate", _TS)),
    "payments": _schema(
        ("id", _L), ("loanid", _L), ("paymentdate", _TS), ("principalpaid", _D),
        ("interestpaid", _D), ("otherfeepaid", _D)),
    "lead_options": _schema(("leadID", _L), ("subid15", _I)),
}

# Tables that only some jobs read.
FURTHER_SCHEMAS: dict[str, T.StructType] = {
    "application_costs": _schema(
        ("id", _L), ("loanid", _L), ("checkdate", _TS), ("underwriting_cost", _D),
        ("bankVerificationCost", _D)),
}

# Key and parent references of each source table, used by the key audit.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "campaigns": ("id",),
    "leads": ("id",),
    "applicants": ("leadID",),
    "lead_sales": ("leadID",),
    "responses": ("leadID",),
    "loans": ("id",),
    "payment_schedule": ("loanid", "paymentnumber"),
    "payments": ("id",),
    "lead_options": ("leadID",),
}

# (child column, parent table, parent key column)
SOURCE_PARENTS: dict[str, tuple[str, str, str] | None] = {
    "campaigns": None,
    "leads": ("campaign", "campaigns", "id"),
    "applicants": ("leadID", "leads", "id"),
    "lead_sales": ("leadID", "leads", "id"),
    "responses": ("LoanID", "loans", "id"),
    "loans": None,
    "payment_schedule": ("loanid", "loans", "id"),
    "payments": ("loanid", "loans", "id"),
    "lead_options": ("leadID", "leads", "id"),
}

LEAD_FACT_SCHEMA = _schema(
    ("lead_id", _L), ("NC_flg", _I), ("Store_Type", _S), ("lead_post_price", _D),
    ("acquisition_cost", _D), ("lead_date", _TS), ("monthlyincome", _D), ("paymethod", _S),
    ("LeadResponseStatus", _S), ("fundedAmount", _D), ("loantypeid", _I), ("loanStatus", _I),
    ("first_payment_default", _I), ("approvedate", _TS), ("LoanID", _L), ("productcode", _S),
    ("originaldate", _DATE), ("originaltime", _S), ("leadsold", _I), ("affiliateID", _L),
    ("campaign", _L), ("loanStatusdescription", _S), ("is_originated", _I), ("esign", _I),
    ("esign_time", _TS), ("SDC", _I), ("LeadProvider", _S), ("TotalCPF", _D),
    ("total_principal_paid", _D), ("total_interest_paid", _D), ("total_fees_paid", _D))

LEAD_FACT_COLUMNS = [f.name for f in LEAD_FACT_SCHEMA.fields]
