"""Table definitions for every layer.

Each ``TableDef`` holds a table's columns and Spark types, its key, its
not-null columns and the character limits that the relational definitions
impose.  Jobs conform frames to these by column name (never by position) and
the rule checks in ``lendlake.operators.checks`` read the limits from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(28, 2)
S = T.StringType()
D = T.DateType()
I = T.IntegerType()
L = T.LongType()
TS_NTZ = T.TimestampNTZType()


@dataclass(frozen=True)
class TableDef:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


def _cols(spec: str, types: dict[str, T.DataType]) -> tuple[tuple[str, T.DataType], ...]:
    return tuple((c, types.get(c, S)) for c in spec.split())


_AUDIT = {"CreatedDate": D, "UpdateDate": D}

# --- staging (and bronze, which copies staging whole) -----------------------

STAGED_ACCOUNT = TableDef(
    "CustomerProductAccount",
    _cols(
        "CustomerID FirstName LastName DateOfBirth SSN Ward District City PhoneNumber Email "
        "ProductID ProductName InterestRate AccountID LimitAmount Balance OpenDate CloseDate "
        "Status CreatedDate UpdateDate",
        {"DateOfBirth": D, "InterestRate": RATE, "LimitAmount": MONEY, "Balance": MONEY,
         "OpenDate": D, "CloseDate": D, **_AUDIT},
    ),
    key=("CustomerID", "ProductID", "AccountID"),
    # Character limits of the staging definition.
    max_length={"FirstName": 100, "LastName": 100, "SSN": 20, "Ward": 100, "District": 100,
                "City": 100, "PhoneNumber": 50, "Email": 100, "ProductName": 100, "Status": 100},
)

STAGED_PAYMENT = TableDef(
    "AccountTransactionHistory",
    _cols(
        "AccountID CustomerID ProductID LimitAmount Balance TransactionID Amount Paymentmethod "
        "TransactionType PaymentDate HistoryID CreditScore HistoryDate CreatedDate UpdateDate",
        {"LimitAmount": MONEY, "Balance": MONEY, "Amount": MONEY, "PaymentDate": TS_NTZ,
         "CreditScore": I, "HistoryDate": D, **_AUDIT},
    ),
    key=("AccountID", "TransactionID", "HistoryID"),
    max_length={"Paymentmethod": 100, "TransactionType": 100},
)

STAGED_PRODUCT = TableDef(
    "Product",
    _cols("ProductID ProductName Description InterestRate ProductType CreatedDate UpdateDate",
          {"InterestRate": RATE, **_AUDIT}),
    key=("ProductID",),
    not_null=("ProductName",),
    max_length={"ProductName": 100, "Description": 500, "ProductType": 50},
)

# --- silver -----------------------------------------------------------------

SILVER_CUSTOMER = TableDef(
    "Customer",
    _cols("CustomerID FirstName LastName DateOfBirth SSN Ward District City PhoneNumber Email "
          "CreatedDate UpdateDate", {"DateOfBirth": D, **_AUDIT}),
    key=("CustomerID",),
    not_null=("FirstName", "LastName"),
)

OPTION_SET = TableDef(
    "OptionSetMaster",
    _cols("OptionSetID OptionSetName OptionSetValue Description ReferenceTable ReferenceColumn "
          "CreatedDate UpdateDate", _AUDIT),
    key=("OptionSetID",),
    max_length={"OptionSetName": 50, "OptionSetValue": 50, "Description": 500,
                "ReferenceTable": 50, "ReferenceColumn": 50},
)

SILVER_PRODUCT = TableDef(
    "Product",
    _cols("ProductID ProductName Description InterestRate ProductTypeID CreatedDate UpdateDate",
          {"InterestRate": RATE, **_AUDIT}),
    key=("ProductID",),
    not_null=("ProductName",),
)

SILVER_ACCOUNT = TableDef(
    "CreditAccount",
    _cols("AccountID CustomerID ProductID LimitAmount Balance OpenDate CloseDate StatusID "
          "CreatedDate UpdateDate",
          {"LimitAmount": MONEY, "Balance": MONEY, "OpenDate": D, "CloseDate": D, **_AUDIT}),
    key=("AccountID",),
)

SILVER_PAYMENT = TableDef(
    "TransactionPayment",
    _cols("TransactionPaymentID AccountID Amount PaymentmethodID TransactionTypeID PaymentDate "
          "CreatedDate UpdateDate", {"Amount": MONEY, "PaymentDate": TS_NTZ, **_AUDIT}),
    key=("TransactionPaymentID",),
)

SILVER_HISTORY = TableDef(
    "CreditHistory",
    _cols("HistoryID AccountID CreditScore HistoryDate", {"CreditScore": I, "HistoryDate": D}),
    key=("HistoryID",),
)

SILVER_DATE = TableDef(
    "Date",
    _cols("DateKey FullDate Day Month Year Quarter WeekOfYear FiscalYear",
          {"DateKey": I, "FullDate": D, "Day": I, "Month": I, "Year": I, "Quarter": I,
           "WeekOfYear": I, "FiscalYear": I}),
    key=("DateKey",),
)

# --- gold (lake dimensions carry six history columns) -----------------------

HISTORY_COLUMNS = (("StartDate", D), ("EndDate", D), ("IsCurrent", I),
                   ("ActionChangeType", S), ("ActionChangeTime", TS_NTZ), ("HashKey", S))

CUSTOMER_BUSINESS = _cols("CustomerID FullName FirstName LastName DateOfBirth SSN PhoneNumber "
                          "EmailAddress", {"DateOfBirth": D})
PRODUCT_BUSINESS = _cols("ProductID ProductName Description InterestRate ProductType",
                         {"InterestRate": RATE})
ACCOUNT_BUSINESS = _cols("AccountID CustomerID ProductID OpenDateKey CloseDateKey Status",
                         {"OpenDateKey": I, "CloseDateKey": I})
DATE_BUSINESS = _cols("DateKey FullDate Day Month Year Quarter FiscalYear WeekOfYear",
                      {"DateKey": I, "FullDate": D, "Day": I, "Month": I, "Year": I,
                       "Quarter": I, "FiscalYear": I, "WeekOfYear": I})

DIM_CUSTOMER = TableDef("DimCustomer", (("CustomerKey", L),) + CUSTOMER_BUSINESS + HISTORY_COLUMNS,
                        key=("CustomerKey",))
DIM_PRODUCT = TableDef("DimProduct", (("ProductKey", L),) + PRODUCT_BUSINESS + HISTORY_COLUMNS,
                       key=("ProductKey",))
DIM_ACCOUNT = TableDef("DimAccount", (("AccountKey", L),) + ACCOUNT_BUSINESS + HISTORY_COLUMNS,
                       key=("AccountKey",))
DIM_DATE = TableDef("DimDate", DATE_BUSINESS + HISTORY_COLUMNS, key=("DateKey",))

FACT_PAYMENT = TableDef(
    "FactTransactionPayment",
    _cols("TransactionPaymentID AccountKey DateKey Amount TransactionType ProductKey",
          {"AccountKey": L, "DateKey": I, "Amount": MONEY, "ProductKey": L}),
    key=("TransactionPaymentID",),
)

# --- relational warehouse (history is StartDate, EndDate, IsCurrent) ---------

WAREHOUSE_HISTORY = HISTORY_COLUMNS[:3]

WH_CUSTOMER = TableDef("DimCustomer", (("CustomerKey", L),) + CUSTOMER_BUSINESS + WAREHOUSE_HISTORY,
                       key=("CustomerKey",),
                       max_length={"FirstName": 100, "LastName": 100, "SSN": 20,
                                   "PhoneNumber": 50, "EmailAddress": 100})
WH_PRODUCT = TableDef("DimProduct", (("ProductKey", L),) + PRODUCT_BUSINESS + WAREHOUSE_HISTORY,
                      key=("ProductKey",),
                      max_length={"ProductName": 100, "Description": 500, "ProductType": 50})
WH_ACCOUNT = TableDef("DimAccount", (("AccountKey", L),) + ACCOUNT_BUSINESS + WAREHOUSE_HISTORY,
                      key=("AccountKey",), max_length={"Status": 50})
WH_DATE = TableDef("DimDate",
                   _cols("DateKey Date Day Month Year Quarter Weekday",
                         {"DateKey": I, "Date": D, "Day": I, "Month": I, "Year": I, "Quarter": I}),
                   key=("DateKey",), max_length={"Weekday": 10})
WH_FACT = FACT_PAYMENT

ACCOUNT_TRACKED = ("CustomerID", "ProductID", "OpenDateKey", "CloseDateKey", "Status")
CUSTOMER_TRACKED = ("FullName", "FirstName", "LastName", "DateOfBirth", "SSN", "PhoneNumber",
                    "EmailAddress")
PRODUCT_TRACKED = ("ProductName", "Description", "InterestRate", "ProductType")
