SELECT * FROM $lead_time_distribution
