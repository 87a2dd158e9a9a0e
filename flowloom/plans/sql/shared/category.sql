CASE WHEN source_file LIKE '%Benign%' THEN 'Benign'
     WHEN source_file LIKE '%Spoofing%' THEN 'Spoofing'
     WHEN source_file LIKE '%Recon%' THEN 'Recon'
     WHEN source_file LIKE '%MQTT%' THEN 'MQTT'
     WHEN source_file LIKE '%DDoS%' THEN 'DDoS'
     WHEN source_file LIKE '%DoS%' THEN 'DoS'
     ELSE 'Unknown' END
