make_timestamp(created * 1000000)::DATE
