"""A hand-written synthetic export, small enough to calculate expected results manually."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import yaml

from tallyworks.config import EXPORT_NAMES, SOURCE, STANDARD_SETTINGS
from tallyworks.sources.feeds import (
    ACCOUNTS,
    GENERAL_LEDGER,
    JOURNALS,
    PARTIES,
    SUBLEDGER,
)

# The BNK journal is intentionally missing, and the 2019 record is intentionally malformed.
EXPORT_FEEDS = {
    JOURNALS: """\
DBID,HEADING1,DBTYPE
SAL,Sales,SAL
PUR,Purchases,PUR
MSC,Miscellaneous,OTH
""",
    ACCOUNTS: """\
AID,AISTITLE,LONGHEADING1,ABALANCE
6,true,Costs,
60,True,Goods,
604,1,Merchandise,
7,TRUE,Income,
400000,0,Customers,ASSET
440000,0,Suppliers,LIABILITY
604000,0,Purchases,EXPENSE
610000,0,Rent,EXPENSE
620000,0,Wages,EXPENSE
700000,0,Sales,INCOME
740000,0,,INCOME
""",
    PARTIES: """\
CID,CNAME1,CCUSTYPE,CSUPTYPE,CCUSCAT
C1,"Café ""Nord"", SA",C,U,RETAIL
S1,Mill,U,S,
B1,Both Ways,C,S,TRADE
N1,Neither,c,s,
""",
    GENERAL_LEDGER: """\
HYEAR,HMONTH,HDBK,HDOCNO,HDOCDATE,HREM,HID,HCUSSUP,HAMOUNT,HSTATUS,HMATCHNO
2019,x,SAL,1,not-a-date,excluded,700000,,oops,,
2021,7,SAL,1,2021-07-05,invoice,400000,C1,1000.00,T,11
2021,7,SAL,1,2021-07-05,ignored,700000,,-1000.00,,
2021,7,PUR,1,2021-7-9,rent,610000,,100.00,,
2021,7,PUR,1,2021-7-9,rent,440000,S1,-100.00,,
2022,7,SAL,1,2022-07-04,first wins,400000,C1,1550.00,,
2022,8,SAL,1,not-a-date,ignored,700000,,-1500.00,,
2022,7,SAL,1,2022-07-04,ignored,740000,,-50.00,,
2022,7,PUR,1,2022-07-11,goods,604000,,500.00,,
2022,7,PUR,1,2022-07-11,goods,620000,,200.005,,
2022,7,PUR,1,2022-07-11,goods,440000,B1,-700.005,t,12
2022,0,MSC,1,2021-12-31,opening,400000,,300.00,,
2022,13,MSC,01,2022-12-31,closing,6,,40.00,,
2022,13,MSC,01,2022-12-31,closing,700000,,0,,
""",
    SUBLEDGER: """\
HYEAR,HMONTH,HDBK,HDOCNO,HDOCDATE,HREMINT,HID,HAMOUNT,HSTATUS,HMATCHNO
2021,9,SAL,1,2021-09-01,ignored,C1,1000.00,T,11
2022,7,PUR,1,2022-07-11,ignored,B1,-700.005,,
2022,10,BNK,5,2022-10-03,receipt,C1,-1000.00,T,11
2022,11,BNK,5,2022-11-02,payment,S1,100.00,,
2022,11,BNK,6,2022-11-03,misc,N1,5.00,,
""",
}


def write_export(
    output_dir: Path, extra_records: Mapping[str, str] | None = None, **model_overrides
) -> Path:
    """Write the feeds with ``extra_records`` appended, and return the path of their config file."""
    for feed, text in EXPORT_FEEDS.items():
        (output_dir / f"{feed}.csv").write_text(
            text + (extra_records or {}).get(feed, ""), encoding="utf-8"
        )
    feed_configs = {
        name: {"file": str(output_dir / f"{feed}.csv")}
        for feed, name in EXPORT_NAMES.items()
    }
    config = {
        "source": SOURCE,
        SOURCE: {"exclude_years": [2019], **feed_configs},
        "model": {
            "target": str(output_dir / "model"),
            "v_history_cost": {"account_filter": STANDARD_SETTINGS.cost_filter},
            "v_history_revenue": {"account_filter": STANDARD_SETTINGS.revenue_filter},
            **model_overrides,
        },
        "kpi": STANDARD_SETTINGS.kpis,
    }
    (output_dir / "refresh.yaml").write_text(yaml.safe_dump(config))
    return output_dir / "refresh.yaml"
