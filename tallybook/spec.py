"""Report request parameters."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

ROLES = ("customer", "supplier")
ROLE_ACCOUNT_TYPE = {"customer": "receivable", "supplier": "payable"}


@dataclass(frozen=True)
class ReportSpec:
    """Everything that scopes and shapes a partner-ledger report.

    Dates are inclusive. Empty id sets mean "no restriction" except where
    noted. ``layout`` picks the grouping: ``partner`` nets all control
    accounts of a partner and company together, ``account`` keeps each
    account code and name apart.
    """

    date_start: date | None = None
    date_end: date | None = None
    layout: str = "partner"
    # Which control accounts count: receivable (customer), payable (supplier).
    roles: tuple[str, ...] = ROLES
    # Explicit account codes; when given, lines must be on one of these codes
    # (and, if roles were narrowed, also on a role's code).
    codes: tuple[str, ...] | None = None
    # 'posted', 'draft', or None for anything but cancelled.
    doc_state: str | None = None
    # Companies of the document header; empty means all.
    companies: tuple[int, ...] = ()
    # Our branches; empty means every known branch (documents without one drop).
    branches: tuple[int, ...] = ()
    # The partner's branches; None means no restriction (NULL never matches a set).
    partner_branches: tuple[int, ...] | None = None
    # Analytic accounts (cost centres) of the lines; None means no restriction.
    analytic: tuple[int, ...] | None = None
    # A currency id, "company" for each company's own currency, or None.
    currency: int | str | None = None
    # One partner, or a cohort by salesperson and role.
    partner: int | None = None
    salesperson: int | None = None
    cohort_customers: bool = False
    cohort_suppliers: bool = False
    # Draft payments counted as if posted.
    include_drafts: bool = False
    draft_attribution: str = "single"  # or "fan_out"
    default_company: int = 1
    # Hide flagged customer credit notes together with the invoices they reverse.
    hide_reversed: bool = False
    # Leave notes that don't fully reverse their invoice in the report, instead of failing.
    keep_mismatched: bool = False
    hide_zero: bool = False

    def but(self, **changes) -> ReportSpec:
        return replace(self, **changes)

    def require_period(self) -> ReportSpec:
        """Shapes with an opening part need a start date (and an end date)."""
        if self.date_start is None or self.date_end is None:
            raise ValueError("this report needs date_start and date_end")
        return self.validate()

    def validate(self) -> ReportSpec:
        if self.layout not in ("partner", "account"):
            raise ValueError(f"unknown layout {self.layout!r}")
        if not self.roles and not self.codes:
            raise ValueError("no account selected: give a role or account codes")
        if self.codes is not None and len(self.codes) == 0:
            raise ValueError("the account code set is empty")
        for r in self.roles:
            if r not in ROLES:
                raise ValueError(f"unknown role {r!r}")
        if self.doc_state not in (None, "posted", "draft"):
            raise ValueError(f"unknown document state {self.doc_state!r}")
        if self.draft_attribution not in ("single", "fan_out"):
            raise ValueError(f"unknown draft attribution {self.draft_attribution!r}")
        if self.date_start and self.date_end and self.date_start > self.date_end:
            raise ValueError("date_start is after date_end")
        return self
