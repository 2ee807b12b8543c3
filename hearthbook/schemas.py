"""Declared schemas of the stored tables and the app vocabulary they use.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 2)
# Sums, differences and all money columns in results.
MONEY_OUT = DecimalType(38, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D, TS = StringType(), LongType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "households": _schema(("user_id", S), ("created_at", TS)),
    "transactions": _schema(
        ("txn_id", L), ("user_id", S), ("ts", TS), ("kind", S), ("category", S), ("account", S),
        ("amount", MONEY), ("description", S), ("member", S), ("destination", S),
        ("recurring", B), ("frequency", S)),
    "accounts": _schema(("user_id", S), ("name", S), ("account_type", S), ("opening_balance", MONEY)),
    "goals": _schema(("user_id", S), ("name", S), ("target_amount", MONEY), ("contributed", MONEY),
                     ("target_date", D)),
    "categories": _schema(("user_id", S), ("kind", S), ("name", S)),
    "members": _schema(("user_id", S), ("name", S)),
    "config": _schema(("user_id", S), ("key", S), ("value", S)),
    "signups": _schema(
        ("signup_id", L), ("user_id", S), ("submitted_at", TS), ("members_text", S),
        ("income_amount", MONEY), ("income_frequency", S), ("income_member", S), ("account_name", S),
        ("opening_balance", MONEY), ("goal_name", S), ("goal_target", MONEY), ("goal_days", I)),
    "ledger_imports": _schema(
        ("upload_id", L), ("user_id", S), ("mode", S), ("uploaded_at", TS), ("line_no", I),
        ("fecha", S), ("tipo", S), ("categoria", S), ("cuenta", S), ("monto", S),
        ("descripcion", S), ("miembro", S), ("destino", S), ("recurrente", S), ("frecuencia", S)),
    "entries": _schema(
        ("entry_id", L), ("user_id", S), ("submitted_at", TS), ("ts", TS), ("kind", S),
        ("category", S), ("account", S), ("amount", MONEY), ("description", S), ("member", S),
        ("destination", S), ("recurring", B), ("frequency", S)),
    "ledger_edits": _schema(
        ("edit_id", L), ("user_id", S), ("action", S), ("txn_id", L), ("ts", S), ("kind", S),
        ("category", S), ("account", S), ("amount", S), ("description", S), ("member", S),
        ("destination", S), ("recurring", B), ("frequency", S)),
    "catalog_requests": _schema(
        ("request_id", L), ("user_id", S), ("requested_at", TS), ("target", S), ("action", S),
        ("kind", S), ("name", S), ("new_name", S), ("account_type", S), ("amount", MONEY),
        ("start_date", D), ("end_date", D), ("target_date", D)),
    "upload_undos": _schema(("undo_id", L), ("user_id", S), ("upload_id", L)),
    "saved_lists": _schema(("save_id", L), ("user_id", S), ("target", S),
                           ("items", ArrayType(_schema(("kind", S), ("name", S))))),
}

LEDGER_COLUMNS = [f.name for f in TABLE_SCHEMAS["transactions"].fields]

# Transaction kinds, matched exactly (case, accents and spaces matter).
INCOME, EXPENSE, TRANSFER = "Ingreso", "Gasto", "Transferencia"
KINDS = [INCOME, EXPENSE, TRANSFER]

# The "none" marker of member, category and destination; it is a value, not null.
NONE_MARK = "N/A"
# Filter value that turns a kind or member filter off.
ALL_MARK = "Todos"

# Payments per year of each recurring frequency; a monthly equivalent is
# amount * payments / 12. Any other frequency text counts 0.
PAYMENTS_PER_YEAR = {
    "Semanal": 52, "Quincenal": 24, "Mensual": 12, "Bimensual": 6, "Trimestral": 4, "Anual": 1,
    "Única/N/A": 0,
}
ONE_OFF = "Única/N/A"
WEEKLY, HALF_MONTHLY = "Semanal", "Quincenal"
# Months from one due date to the next; half-monthly bills fall due again 15 days after each.
MONTHS_BETWEEN_PAYMENTS = {"Quincenal": 1, "Mensual": 1, "Bimensual": 2, "Trimestral": 3, "Anual": 12}
FREQUENCIES = ["Semanal", "Quincenal", "Mensual", "Bimensual", "Trimestral", "Anual", "Única/N/A"]

# Weekday labels, Monday first.
WEEKDAY_LABELS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Category lists a household uses until it stores its own.
DEFAULT_INCOME_CATEGORIES = ["Salario", "Freelance", "Regalo", "Inversión", "Otros Ingresos"]
DEFAULT_EXPENSE_CATEGORIES = ["Alquiler", "Comida", "Transporte", "Servicios", "Entretenimiento",
                              "Deudas", "Otros Gastos"]
# Category a kind without any list accepts.
FALLBACK_CATEGORY = "Otros"

# The account every household has until it stores its own.
DEFAULT_ACCOUNT = ("Efectivo", "Efectivo", 0)
# Account types offered by the account form, and the type given to names found in imports.
ACCOUNT_TYPES = ["Efectivo", "Banco", "Crédito", "Inversión", "Otro"]
IMPORTED_ACCOUNT_TYPE = "Importada"

# Settings keys and the budget used when none is stored.
BUDGET_KEY = "budget_config"
LIMITS_KEY = "category_budgets"
DEFAULT_BUDGET_AMOUNT = 1000
DEFAULT_BUDGET_DAYS = 15

# Whole-cell texts a CSV reader treats as missing.
NULL_TOKENS = ["", "N/A", "n/a", "NA", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
               "NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# CSV ledger headers as users' files carry them, and our column for each.
CSV_HEADERS = {
    "Fecha": "ts", "Tipo": "kind", "Categoría": "category", "Cuenta": "account", "Monto": "amount",
    "Descripción": "description", "Miembro": "member", "Destino": "destination",
    "Recurrente": "recurring", "Frecuencia": "frequency",
}
REQUIRED_CSV_HEADERS = ["Fecha", "Tipo", "Categoría", "Cuenta", "Monto"]

# Columns of an uploaded-lines table, required first, in reporting order.
IMPORT_REQUIRED = ["fecha", "tipo", "categoria", "cuenta", "monto"]
IMPORT_OPTIONAL = ["descripcion", "miembro", "destino", "recurrente", "frecuencia"]

# Setup-wizard values.
SETUP_FREQUENCIES = ["Quincenal", "Mensual", "Semanal", "Bimensual", "Anual"]
SETUP_DEFAULT_FREQUENCY = "Quincenal"
SETUP_DEFAULT_MEMBER = "Titular Principal"
SETUP_ACCOUNT_TYPE = "Banco"
SETUP_INCOME_CATEGORY = "Salario"
SETUP_INCOME_DESCRIPTION = "Ingreso Principal (Configuración Inicial)"
