"""DuckDB SQL equivalents of the chat's SQL guard and result preview, using the jobs' default parameters."""

from cuadre.plans.chat.screening import FORBIDDEN_WORDS
from cuadre.plans.sql import REPORTED_LINES

_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(13)"

SQL_GUARD_VERDICTS_SQL = rf"""
WITH unwrapped AS (
    SELECT codigo, regexp_replace(trim(sentencia, {_WHITE_SPACE}), '^(```[sS][qQ][lL][ \t\r\n]*)?(```)?', '') AS opened,
           trim(regexp_replace(opened, '```$', ''), {_WHITE_SPACE}) AS cleaned
    FROM consulta_chat
), searched AS (
    SELECT *, [word FOR word IN {list(FORBIDDEN_WORDS)} IF contains(upper(cleaned), word)][1] AS found FROM unwrapped
)
SELECT codigo, cleaned,
       CASE WHEN starts_with(upper(cleaned), 'SELECT') IS NOT TRUE THEN 'not_select'
            WHEN found IS NOT NULL THEN 'forbidden_word'
            WHEN regexp_matches(upper(cleaned), 'INFORMATION_SCHEMA|PG_') THEN 'system_schema'
            ELSE 'accepted' END AS verdict,
       if(verdict = 'forbidden_word', found, NULL) AS word,
       regexp_matches(lower(cleaned), 'legalizacion|consignacion') IS TRUE AS names_allowed_table
FROM searched"""

INVOICED_PER_REPORT_AND_CATEGORY_SQL = f"""
SELECT codigo, categoria, sum(valorconfactura) AS total FROM {REPORTED_LINES}
GROUP BY ALL ORDER BY total DESC, codigo, categoria LIMIT 10000"""

RESULT_JSON_PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY total DESC, empleado, nombreempleado))::INTEGER AS row_no, *,
       least(count(*) OVER (), 10000) AS result_rows,
       format('{{"empleado":{},"nombreempleado":{},"total":{}}}', ifnull(to_json(empleado)::VARCHAR, 'null'),
              ifnull(to_json(nombreempleado)::VARCHAR, 'null'), ifnull(total::VARCHAR, 'null')) AS json
FROM (SELECT empleado, nombreempleado, sum(valor) AS total FROM consignacion GROUP BY ALL)
QUALIFY row_no <= 100"""
