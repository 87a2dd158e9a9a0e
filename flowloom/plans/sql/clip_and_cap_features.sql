SELECT flow_id, CASE WHEN iat < 0 THEN 0 ELSE iat END AS iat_clipped,
       CASE WHEN header_length > cap THEN cap ELSE header_length END AS header_capped,
       CASE WHEN header_capped > -1 THEN ln(1 + header_capped) END AS header_log
FROM (SELECT *, $header_cap AS cap FROM $clean_flows)
