SELECT event_id, trace_id, span_id, agent_name, span_kind, start_ts, arrival_hour FROM live_spans
