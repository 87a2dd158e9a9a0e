replace(source_file, '_train.pcap.csv', '')
