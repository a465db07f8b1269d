"""Column names and table schemas.

Downstream consumers depend on the physical column names; the constants provide readable aliases.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TIME = "dat_data_transaction"
SENDER = "cod_endereco_enviado"
RECEIVER = "cod_endereco_recebido"
AMOUNT = "vlr_valor"
TYPE = "des_tipo_transacao"
REGION = "des_regiao"
PREFIX = "vlr_ip_prefixo"
LOGINS = "vlr_login_frequencia"
DURATION = "vlr_duracao_sessao"
PATTERN = "des_comportamento_compra"
AGE_BAND = "des_faixa_etaria"
SCORE = "vlr_score_risco"
CATEGORY = "des_categoria_risco"

# The upload time of a row's source file. Rows with the same timestamp form a batch.
BATCH_TIMESTAMP = "dat_data_upload_bucket"
RAW_BATCH_TIMESTAMP = "date_upload_file_bucket"

# The transaction's business key. Not unique in any layer, because source files contain duplicates and corrections.
KEY = (TIME, SENDER, RECEIVER)

# Raw column -> bronze and silver column, in table order.
CURATED_NAMES = {
    "timestamp": TIME,
    "sending_address": SENDER,
    "receiving_address": RECEIVER,
    "amount": AMOUNT,
    "transaction_type": TYPE,
    "location_region": REGION,
    "ip_prefix": PREFIX,
    "login_frequency": LOGINS,
    "session_duration": DURATION,
    "purchase_pattern": PATTERN,
    "age_group": AGE_BAND,
    "risk_score": SCORE,
    "anomaly": CATEGORY,
    RAW_BATCH_TIMESTAMP: BATCH_TIMESTAMP,
}

LANDING_COLUMNS = tuple(name for name in CURATED_NAMES if name != RAW_BATCH_TIMESTAMP)

DECIMAL_TYPE = DecimalType(38, 9)


def _transactions(measure_type: DataType) -> StructType:
    column_types = {
        TIME: TimestampType(),
        AMOUNT: measure_type,
        LOGINS: measure_type,
        DURATION: measure_type,
        SCORE: DoubleType(),
        BATCH_TIMESTAMP: TimestampType(),
    }
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in CURATED_NAMES.values()
        ]
    )


RAW_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in LANDING_COLUMNS),
        StructField(RAW_BATCH_TIMESTAMP, TimestampType()),
    ]
)
TRANSACTIONS_SCHEMA = _transactions(DECIMAL_TYPE)
FLOAT_TRANSACTIONS_SCHEMA = _transactions(DoubleType())

QUALITY_REPORT_SCHEMA = StructType(
    [
        StructField("data_execucao", TimestampType(), nullable=False),
        StructField("tabela", StringType(), nullable=False),
        StructField("coluna", StringType(), nullable=False),
        StructField("regra", StringType(), nullable=False),
        StructField("qtd_registros", LongType(), nullable=False),
        StructField("qtd_erros", LongType(), nullable=False),
        StructField("percentual_erro", DoubleType(), nullable=False),
        StructField("percentual_conformidade", DoubleType(), nullable=False),
        StructField("status", StringType(), nullable=False),
        StructField("descricao_erro", StringType()),
    ]
)
