-- uses: capacity_without_schedule, driver_schedule
SELECT c.*
FROM capacity_without_schedule c
ANTI JOIN driver_schedule s ON s.area = c.area AND s.type = 'BLUE'
