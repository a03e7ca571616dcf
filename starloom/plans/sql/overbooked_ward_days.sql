SELECT admission_date, datasource, ward_id, ward_name, care_centre_name, ward_capacity,
       total_occupied_beds, -total_available_beds AS excess
FROM daily
WHERE total_available_beds < 0
