-- The loadable line that wins each grain.
SELECT * FROM {{trimmed_lines}} ANTI JOIN {{trade_load_rejects}} USING (line_id)
QUALIFY row_number() OVER (
    PARTITION BY period, counterparty, code, flow_code, staging_file = 'mirror'
    ORDER BY staging_file = 'bridge' DESC, extracted_time DESC NULLS LAST, line_id DESC) = 1
