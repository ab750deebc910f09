-- Each distinct boundary row, whether it is a half of a cut programme, and its chain.
SELECT file, row_no, chain_len > 1 AS paired,
       CASE WHEN chain_len > 1 THEN chain_file END AS chain_file,
       CASE WHEN chain_len > 1 THEN chain_row_no END AS chain_row_no,
       CASE WHEN chain_len > 1 THEN chain_pos END::INT AS chain_pos
FROM ({day_span_chains})
