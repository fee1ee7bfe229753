"""Which rule cleans which column, per report format.

Three formats share one set of rules: tenders and invitations (``F1``,
``procedimientos_lic_inv``), direct awards (``F2``, ``procedimientos_adj``)
and the combined report (``FG``, ``procedimientos_lic_adj_inv``). A rule is
bound by column name; each format lists its cleaned columns in output order.
Columns a format does not route are not emitted.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from pulcro.operators.rules import Rule, repaired_rule

# Rule for every routed column name (all formats).
COLUMN_RULES = {
    "ejercicio": "year",
    "tipo_procedimiento": "procedure_type",
    # person names
    "nombre_adjudicado": "person_name",
    "primer_apellido_adjudicado": "person_name",
    "segundo_apellido_adjudicado": "person_name",
    "nombre_contratista_proveedor": "person_name",
    "primer_apellido_contratista": "person_name",
    "segundo_apellido_contratista": "person_name",
    "nombre_persona_fisica_ganadora": "person_name",
    "primer_apellido_persona_fisica_ganadora": "person_name",
    "segundo_apellido_persona_fisica_ganadora": "person_name",
    # companies and tax ids
    "razon_social_adjudicado": "company",
    "razon_social_contratista": "company",
    "denominacion_razon_social": "company",
    "rfc_adjudicado": "tax_id",
    "rfc_contratista": "tax_id",
    "rfc_contratista_proveedor": "tax_id",
    # fiscal address
    "domicilio_fiscal_tipo_vialidad": "road_type",
    "domicilio_fiscal_nombre_vialidad": "street",
    "domicilio_fiscal_numero_exterior": "exterior_number",
    "domicilio_fiscal_numero_interior": "interior_number",
    "domicilio_fiscal_tipo_asentamiento": "settlement_type",
    "domicilio_fiscal_nombre_asentamiento": "address_name",
    "domicilio_fiscal_nombre_localidad": "address_name",
    "domicilio_fiscal_nombre_municipio": "address_name",
    "domicilio_fiscal_nombre_municipio_delegacion": "address_name",
    "domicilio_fiscal_clave_municipio": "municipality_code",
    "domicilio_fiscal_clave_entidad_federativa": "state_code",
    "domicilio_fiscal_nombre_entidad_federativa": "state_name",
    "domicilio_fiscal_codigo_postal": "postal_code",
    "numero_contrato": "address_name",
    # foreign address
    "domicilio_extranjero_ciudad": "free_text",
    "domicilio_extranjero_calle": "free_text",
    "domicilio_extranjero_numero": "interior_number",
    "domicilio_extranjero_pais": "country",
    # offices and funding
    "area_solicitante": "free_text",
    "area_contratante": "free_text",
    "area_responsable_ejecucion": "free_text",
    "area_responsable_informacion": "free_text",
    "origen_recursos_publicos": "free_text",
    "fuente_financiamiento": "hyphen_text",
    "tipo_fondo_participacion_aportacion": "hyphen_text",
    "mecanismos_vigilincia_supervision": "hyphen_text",
    "mecanismos_vigilancia_supervision": "hyphen_text",
    # money
    "tipo_moneda": "currency",
    "tipo_cambio_referencia": "currency",
    "forma_pago": "payment",
}


def rule_for(column: str) -> str:
    if column.startswith("fecha_"):
        return "date"
    if column.startswith("monto_"):
        return "amount"
    return COLUMN_RULES[column]


# Output names that may arrive under another spelling.
ALTERNATE_SOURCES = {
    "domicilio_fiscal_nombre_municipio": ["domicilio_fiscal_nombre_municipio_delegacion"],
    "domicilio_fiscal_nombre_municipio_delegacion": ["domicilio_fiscal_nombre_municipio"],
    "mecanismos_vigilincia_supervision": ["mecanismos_vigilancia_supervision"],
    "mecanismos_vigilancia_supervision": ["mecanismos_vigilincia_supervision"],
}

_ADDRESS = [
    "domicilio_fiscal_tipo_vialidad", "domicilio_fiscal_nombre_vialidad",
    "domicilio_fiscal_numero_exterior", "domicilio_fiscal_numero_interior",
    "domicilio_fiscal_tipo_asentamiento", "domicilio_fiscal_nombre_asentamiento",
    "domicilio_fiscal_nombre_localidad",
]

AWARD_COLUMNS = [
    "ejercicio", "fecha_inicio_periodo", "fecha_termino_periodo", "tipo_procedimiento",
    "nombre_adjudicado", "primer_apellido_adjudicado", "segundo_apellido_adjudicado",
    "razon_social_adjudicado", "rfc_adjudicado", *_ADDRESS,
    "domicilio_fiscal_clave_municipio", "domicilio_fiscal_nombre_municipio",
    "domicilio_fiscal_clave_entidad_federativa", "domicilio_fiscal_nombre_entidad_federativa",
    "domicilio_fiscal_codigo_postal", "domicilio_extranjero_ciudad", "domicilio_extranjero_calle",
    "domicilio_extranjero_numero", "area_solicitante", "area_responsable_ejecucion",
    "fecha_contrato", "fecha_inicio_vigencia_contrato", "fecha_termino_vigencia_contrato",
    "monto_contrato_sin_impuestos", "monto_contrato_con_impuestos", "monto_minimo",
    "monto_maximo", "tipo_moneda", "tipo_cambio_referencia", "forma_pago",
    "monto_garantias_contragarantias", "fecha_inicio_plazo_entrega_ejecucion",
    "fecha_termino_plazo_entrega_ejecucion", "origen_recursos_publicos",
    "fuente_financiamiento", "mecanismos_vigilincia_supervision",
    "area_responsable_informacion", "fecha_validacion", "fecha_actualizacion",
]

TENDER_COLUMNS = [
    "ejercicio", "fecha_inicio_periodo", "fecha_termino_periodo", "tipo_procedimiento",
    "fecha_convocatoria_invitacion", "fecha_junta_aclaraciones",
    "nombre_contratista_proveedor", "primer_apellido_contratista",
    "segundo_apellido_contratista", "razon_social_contratista", "rfc_contratista", *_ADDRESS,
    "domicilio_fiscal_clave_municipio", "domicilio_fiscal_nombre_municipio_delegacion",
    "domicilio_fiscal_clave_entidad_federativa", "domicilio_fiscal_nombre_entidad_federativa",
    "domicilio_fiscal_codigo_postal", "domicilio_extranjero_ciudad", "domicilio_extranjero_calle",
    "domicilio_extranjero_numero", "area_solicitante", "area_responsable_ejecucion",
    "area_contratante", "numero_contrato", "fecha_contrato", "fecha_inicio_vigencia_contrato",
    "fecha_termino_vigencia_contrato", "monto_contrato_sin_impuestos",
    "monto_total_contrato_con_impuestos", "monto_minimo_con_impuestos",
    "monto_maximo_con_impuestos", "tipo_moneda", "tipo_cambio_referencia", "forma_pago",
    "monto_total_garantias", "fecha_inicio_plazo_entrega_ejecucion",
    "fecha_termino_plazo_entrega_ejecucion", "origen_recursos_publicos",
    "fuente_financiamiento", "tipo_fondo_participacion_aportacion",
    "mecanismos_vigilancia_supervision", "area_responsable_informacion", "fecha_validacion",
    "fecha_actualizacion",
]

COMBINED_COLUMNS = [
    "ejercicio", "fecha_inicio_periodo", "fecha_termino_periodo", "tipo_procedimiento",
    "fecha_contratacion_invitacion", "fecha_junta_aclaraciones",
    "nombre_persona_fisica_ganadora", "primer_apellido_persona_fisica_ganadora",
    "segundo_apellido_persona_fisica_ganadora", "denominacion_razon_social",
    "rfc_contratista_proveedor", *_ADDRESS,
    "domicilio_fiscal_clave_municipio", "domicilio_fiscal_nombre_municipio",
    "domicilio_fiscal_clave_entidad_federativa", "domicilio_fiscal_nombre_entidad_federativa",
    "domicilio_fiscal_codigo_postal", "domicilio_extranjero_ciudad", "domicilio_extranjero_calle",
    "domicilio_extranjero_numero", "area_solicitante", "area_responsable_ejecucion",
    "area_contratante", "numero_contrato", "fecha_contrato", "fecha_inicio_vigencia_contrato",
    "fecha_termino_vigencia_contrato", "monto_contrato_sin_impuestos",
    "monto_total_contrato_con_impuestos", "monto_minimo_con_impuestos",
    "monto_maximo_con_impuestos", "tipo_moneda", "tipo_cambio_referencia", "forma_pago",
    "monto_total_garantias", "fecha_inicio_plazo_entrega", "fecha_termino_plazo_entrega",
    "origen_recursos_publicos", "fuente_financiamiento", "tipo_fondo_participacion_aportacion",
    "mecanismos_vigilincia_supervision", "area_responsable_informacion", "fecha_validacion",
    "fecha_actualizacion",
]


class Format:
    """A report format: its table, key columns and cleaned columns."""

    def __init__(self, code: str, table: str, keys: list[str], columns: list[str]):
        self.code = code
        self.table = table
        self.keys = keys
        self.columns = columns

    def routing(self, df: DataFrame, repairs: Collection[str] = ()) -> list[tuple[str, str, Rule]]:
        """``(output, source, rule)`` for each cleaned column, resolving
        alternate spellings against the table. A routed column the table
        lacks under every spelling is an error. ``repairs`` are explained in
        ``pulcro.operators.rules.REPAIRS``."""
        have = set(df.columns)
        out = []
        for c in self.columns:
            src = next((s for s in [c, *ALTERNATE_SOURCES.get(c, [])] if s in have), None)
            if src is None:
                raise KeyError(f"{self.table} has no column {c}")
            out.append((c, src, repaired_rule(c, rule_for(c), repairs)))
        return out


AWARD = Format("F2", "procedimientos_adj", ["id_procedimiento"], AWARD_COLUMNS)
TENDER = Format("F1", "procedimientos_lic_inv", ["id_procedimiento"], TENDER_COLUMNS)
COMBINED = Format("FG", "procedimientos_lic_adj_inv", ["id", "id_procedimiento"], COMBINED_COLUMNS)
FORMATS = {f.code: f for f in (AWARD, TENDER, COMBINED)}
